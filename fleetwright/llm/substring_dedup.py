"""Remove duplicate passages that already appear in an earlier document.

Earlier documents serve as references. They are partitioned into shards, a suffix automaton is built per shard,
and documents are streamed through the automata to compute matching statistics. Matching every document against
every shard would be quadratic, so fingerprints first identify candidate pairs (``passage_routes``), each with
a reference document (the source) and a document to check against it (the reader).
The shard with the hottest references is broadcast; the others, which grow with the corpus, are co-partitioned
with their readers.
"""

import math
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from fleetwright.llm.frames import (
    Batches,
    column,
    extend_from,
    no_broadcast,
    keeps_only_its_result,
    let,
    to_long_batches,
    map_batches,
    iter_rows,
    stage,
    make_text_udf,
    text_of,
)
from fleetwright.llm.passage_routes import MAX_FAN_OUT, find_routes
from fleetwright.llm.suffix_automaton import SuffixAutomaton
from fleetwright.llm.words import WORD_PATTERN, merge_ranges

_READER_COLUMNS = ["id", "version", "first", "words"]
_SPAN_COLUMNS = ["id", "version", "first", "end"]
_SPAN_SCHEMA = "id long, version long, first long, end long"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<first_word: long, end_word: long>>"
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(
            pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})
        ),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_words: int = 100_000,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input texts, and
    duplicates within a document are kept. Every row is returned with its cleaned text plus ``n_words``,
    ``n_removed`` and ``removed_spans`` (maximal ranges of word indices), overwriting columns with those names.
    Each word is removed together with its trailing whitespace; all other formatting is preserved.

    A null text stays null and has zero words. Rows with a null id are excluded from matching. Rows with the
    same integer id, identical or not, are not deduplicated against each other. Texts are never truncated, and
    empty input produces empty output.

    ``shard_words`` sets the approximate size of one automaton (about 600 bytes per word) and caps the broadcast.
    ``max_fan_out`` caps the number of buckets that a few megabytes of text send fingerprints to in one shuffle.
    Neither affects the result.
    """
    doc_id = column(id_col).cast("long")
    text = text_of(text_col)
    texts = docs.select(doc_id.alias("id"), text.alias("text")).filter(
        col("id").isNotNull()
    )
    spans_by_doc = _find_duplicate_spans(texts, min_words, shard_words, max_fan_out)
    remove_spans_udf = make_text_udf(docs.sparkSession, _remove_spans, _RESULT_SCHEMA)

    def build_result(matched_row: Column) -> Column:
        return let(
            remove_spans_udf(text, matched_row["spans"]),
            lambda row: struct(
                coalesce(row["text"], column(text_col)).alias(text_col),
                *(
                    row[name].alias(name)
                    for name in ("n_words", "n_removed", "removed_spans")
                ),
            ),
        )

    return extend_from(
        docs, spans_by_doc, {"id": doc_id, "version": xxhash64(text)}, build_result
    )


@keeps_only_its_result
def _find_duplicate_spans(
    texts: DataFrame, min_words: int, shard_words: int, max_fan_out: int
) -> DataFrame:
    """Return the word ranges to remove from each text, keyed by id and text hash. Ranges may overlap."""
    routes = stage(find_routes(texts, min_words, shard_words, max_fan_out))
    routes = routes.withColumn("block", floor(col("source_first") / shard_words))
    excerpts = stage(_extract_excerpts(texts, routes))
    references = excerpts.filter("source is null").withColumn("source", col("id"))
    readers = excerpts.filter("source is not null")

    hot_source_ids = _select_hot_sources(references, shard_words)
    is_hot = col("source").isin(hot_source_ids)
    spans = _match_broadcast(
        references.filter(is_hot), readers.filter(is_hot), min_words
    ).union(
        _match_sharded(
            references.filter(~is_hot), readers.filter(~is_hot), min_words, shard_words
        )
    )
    return spans.groupBy("id", "version").agg(
        collect_set(array("first", "end")).alias("spans")
    )


def _extract_excerpts(texts: DataFrame, routes: DataFrame) -> DataFrame:
    """Extract the reader excerpt for each route and, for each source block, an excerpt covering all its routes.

    Source rows have a null ``source`` and store their reader count in ``readers``.
    """
    reader_ranges = routes.select(
        col("reader").alias("id"), "source", "block", "first", "end"
    )
    source_ranges = routes.groupBy(col("source").alias("id"), "block").agg(
        F.min("source_first").alias("first"),
        F.max("source_end").alias("end"),
        count("*").alias("readers"),
    )
    ranges = reader_ranges.unionByName(source_ranges, allowMissingColumns=True).groupBy(
        "id"
    )
    ranges = stage(
        ranges.agg(
            collect_list(struct("source", "block", "first", "end", "readers")).alias(
                "wanted"
            )
        )
    )

    def slice_excerpts(words: Column) -> Column:
        def slice_excerpt(span: Column) -> Column:
            span_words = F.slice(
                words,
                (span["first"] + 1).cast("int"),
                (span["end"] - span["first"]).cast("int"),
            )
            return span.withField("words", array_join(span_words, " "))

        return transform("wanted", slice_excerpt)

    slices = let(regexp_extract_all("text", lit(WORD_PATTERN), 0), slice_excerpts)
    excerpts = texts.join(no_broadcast(ranges), "id").select(
        "id", xxhash64("text").alias("version"), inline(slices)
    )
    return excerpts.filter(col("words") != "").distinct()


def _excerpt_weight() -> Column:
    """Return an excerpt's size in words, counting very long words as several."""
    return greatest(col("end") - col("first"), ceil(octet_length("words") / 64))


def _select_hot_sources(references: DataFrame, shard_words: int) -> list[int]:
    """Return the ids of the sources with the most readers, up to the capacity of one shard."""
    sizes = references.groupBy("id").agg(
        F.max("readers").alias("readers"), F.sum(_excerpt_weight()).alias("words")
    )
    hot_source_ids, remaining_words = [], shard_words
    for source_id, _, n_words in sizes.orderBy(desc("readers"), "id").take(
        shard_words // 100 + 1
    ):
        if n_words <= remaining_words:
            hot_source_ids.append(source_id)
            remaining_words -= n_words
    return hot_source_ids


def _match_excerpt(
    automaton: SuffixAutomaton, row: tuple, min_words: int
) -> Iterator[tuple[int, ...]]:
    reader_id, version, offset, words = row
    for start, end in automaton.shared_spans(words.split(" "), reader_id, min_words):
        yield reader_id, version, offset + start, offset + end


def _match_broadcast(
    references: DataFrame, readers: DataFrame, min_words: int
) -> DataFrame:
    """Match reader excerpts against a single broadcast automaton, without shuffling them."""
    passages = sorted(references.select("id", "words").collect())
    automaton_bc = readers.sparkSession.sparkContext.broadcast(
        SuffixAutomaton((doc_id, words.split(" ")) for doc_id, words in passages)
    )

    def match_batches(batches: Batches) -> Batches:
        spans = (
            span
            for row in iter_rows(batches)
            for span in _match_excerpt(automaton_bc.value, row, min_words)
        )
        return to_long_batches(spans, _SPAN_COLUMNS)

    return map_batches(readers.select(_READER_COLUMNS), match_batches, _SPAN_SCHEMA)


def _match_sharded(
    references: DataFrame, readers: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Co-partition and match each shard with its readers. Shards with many readers are replicated across tasks."""
    n_shards = math.ceil(
        (references.agg(F.sum(_excerpt_weight())).first()[0] or 1) / shard_words
    )
    shard = pmod(xxhash64("source", "block"), lit(n_shards)).alias("shard")
    replica_counts = stage(
        readers.groupBy(shard).agg(
            ceil(F.sum(_excerpt_weight()) / (20 * shard_words)).alias("copies")
        )
    )

    def assign_shards(df: DataFrame, salt: Column, is_reader: bool) -> DataFrame:
        df = df.select(shard, *_READER_COLUMNS).join(replica_counts, "shard")
        return df.select(
            "shard",
            salt.alias("copy"),
            lit(is_reader).alias("is_reader"),
            *_READER_COLUMNS,
        )

    def iter_spans(batches: Batches) -> Iterator[tuple[int, ...]]:
        for _, rows in groupby(iter_rows(batches), key=itemgetter(0, 1)):
            automaton = SuffixAutomaton()
            for _, _, is_reader, *row in rows:
                if is_reader:
                    yield from _match_excerpt(automaton, row, min_words)
                else:
                    automaton.add(row[0], row[-1].split(" "))

    sharded_df = assign_shards(
        references, explode(sequence(lit(0), col("copies") - 1)), False
    ).union(assign_shards(readers, pmod(xxhash64("id", "first"), "copies"), True))
    sorted_df = sharded_df.repartition("shard", "copy").sortWithinPartitions(
        "shard", "copy", "is_reader", "id"
    )
    return map_batches(
        sorted_df,
        lambda batches: to_long_batches(iter_spans(batches), _SPAN_COLUMNS),
        _SPAN_SCHEMA,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text and return result structs, with a null ``text`` if nothing was removed."""
    results = []
    for text, ranges in zip(
        texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()
    ):
        if not ranges:
            results.append((None, len(text.split()), 0, []))
            continue
        removed = merge_ranges(ranges)
        words = re.findall(rb"\S+\s*", text)
        bounds = [0, *(bound for span in removed for bound in span), len(words)]
        segments = [
            b"".join(words[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
        ]
        indent = text[: len(text) - len(text.lstrip())]
        results.append(
            (
                b"".join([indent, *segments]),
                len(words),
                sum(end - start for start, end in removed),
                removed,
            )
        )
    return pa.array(results, _RESULT_TYPE)
