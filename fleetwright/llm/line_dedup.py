"""Remove exact and near-duplicate lines across a corpus. Runs entirely in the JVM.

Exact duplicates are found by fingerprint, and near duplicates by the segment-partition join in ``edit_join``.
Full-corpus passes shuffle only hashes; text is shuffled only for lines that share a segment with another line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    crc32,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetwright.llm.edit_join import find_near_duplicate_lines, segment_keys
from fleetwright.llm.frames import (
    column,
    extend_from,
    keeps_only_its_result,
    let,
    skew_join,
    stage,
)


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_size: int = 16,
) -> DataFrame:
    """Drop every line that is within ``max_edits`` character edits of an earlier line in the corpus.

    Lines are split on line feeds and ordered by document id, then line number. Matching runs against the
    input, so the earlier line may itself be dropped. Lines shorter than ``min_length`` only match exact
    duplicates, which are detected by a 96-bit fingerprint. Blank lines are always kept.

    Returns every row with its cleaned text plus ``n_lines``, ``n_exact`` (exact duplicates dropped),
    ``n_near`` (near duplicates dropped) and ``dropped_lines`` (zero-based line numbers), replacing existing
    columns of those names. Null texts stay null; null and empty texts have no lines. Rows with a null id are
    excluded from matching and keep their text. Duplicate rows count as one document and get the same result;
    different texts with the same id are ordered by hash. Texts and lines are never truncated, and empty
    input produces empty output.

    ``bucket_size`` is roughly how many lines a probe is compared with at a time. It affects performance only.
    """
    text_hash = xxhash64(column(text_col))
    lines = (
        docs.filter(column(id_col).isNotNull())
        .select(
            column(id_col).alias("doc"),
            text_hash.alias("version"),
            column(text_col).alias("text"),
        )
        .select(
            "doc", "version", posexplode(split("text", "\n")).alias("number", "line")
        )
        .filter(col("line").rlike(r"\S"))
        .select(
            struct("doc", "version", "number").alias("place"),
            "line",
            xxhash64("line").alias("hash"),
        )
        .withColumn("length", length("line"))
    )
    duplicates = _find_duplicate_lines(lines, max_edits, min_length, bucket_size)
    join_keys = {"doc": column(id_col), "version": text_hash}
    return extend_from(
        docs, duplicates, join_keys, lambda row: _remove_lines(text_col, row)
    )


@keeps_only_its_result
def _find_duplicate_lines(
    lines: DataFrame, max_edits: int, min_length: int, bucket_size: int
) -> DataFrame:
    """Return the line ``numbers`` to drop and the near-duplicate count for each document with duplicates."""
    meets_min_length = col("length") >= min_length
    keys = when(
        meets_min_length, array(*segment_keys(col("line"), col("length"), max_edits))
    )
    fingerprints = stage(
        lines.select("place", "hash", crc32("line").alias("crc"), keys.alias("keys"))
    )
    candidates = _find_candidate_lines(
        lines.filter(meets_min_length), fingerprints, max_edits
    )
    return (
        _find_exact_duplicates(fingerprints)
        .select("place.*", lit(True).alias("exact"))
        .unionByName(
            find_near_duplicate_lines(candidates, max_edits, bucket_size).select(
                "place.*", lit(False).alias("exact")
            )
        )
        .groupBy("doc", "version")
        .agg(
            sort_array(collect_set("number")).alias("numbers"),
            count_if(~col("exact")).alias("n_near"),
        )
    )


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    groups = fingerprints.groupBy("hash", "crc").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    return skew_join(
        fingerprints, stage(groups.filter("copies > 1")), ["hash", "crc"], "copies"
    ).filter("place > first")


def _find_candidate_lines(
    lines: DataFrame, fingerprints: DataFrame, max_edits: int
) -> DataFrame:
    """Return the first occurrence of each distinct line that shares a segment bucket with a different line."""
    probes = fingerprints.select(
        "hash", posexplode("keys").alias("slot", "key")
    ).filter(col("key").isNotNull())
    is_shared = (F.min("slot") <= max_edits) & (F.min("hash") != F.max("hash"))
    buckets = probes.groupBy("key").agg(when(is_shared, count("*")).alias("size"))
    matched_probes = skew_join(probes, stage(buckets.dropna()), ["key"], "size")
    hashes = stage(matched_probes.groupBy("hash").count())
    return stage(
        skew_join(lines, hashes, ["hash"], "count")
        .groupBy("line")
        .agg(F.min("place").alias("place"))
    )


def _remove_lines(text_col: str, duplicates: Column) -> Column:
    text = column(text_col)
    dropped_indices = coalesce(duplicates["numbers"], array())
    n_near = coalesce(duplicates["n_near"], lit(0))

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    return struct(
        when(duplicates.isNull(), text)
        .otherwise(let(split(text, "\n"), rebuild_text))
        .alias(text_col),
        when(text != "", size(split(text, "\n")))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        (size(dropped_indices) - n_near).alias("n_exact"),
        n_near.alias("n_near"),
        dropped_indices.alias("dropped_lines"),
    )
