"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

Signature trees (see ``signature_tree``) find the similar pairs. A single tree over the corpus would not fit in
one task and its upper bitmaps would saturate, so documents are first assigned to candidate groups, each with its
own tree. Any two similar documents share a group because their rarest shingles must overlap (prefix filtering).
The trees are traversed twice: first with compact signatures, then with the full sets of the remaining candidates.
"""

import math
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from fleetwright.llm.components import connected_components
from fleetwright.llm.frames import (
    Batches,
    column,
    no_broadcast,
    keeps_only_its_result,
    to_long_batches,
    map_batches,
    iter_rows,
    stage,
    text_of,
    rebatch_by_text_size,
)
from fleetwright.llm.signature_tree import (
    cluster_signatures,
    cluster_similar_sets,
    compute_signature,
    signature_width,
)
from fleetwright.llm.words import Words, hash_windows, counts_to_offsets

_SKETCH_PARTS = 256
# Fixed overhead per tree member, measured in shingles.
_MEMBER_WEIGHT = 256
_SMALL_SIGNATURE_BITS = 2


@keeps_only_its_result
def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tree_shingles: int = 2_000_000,
    sketch_cells: int = 1 << 20,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's set contains its distinct ``shingle_words``-word shingles, with ASCII letters lowercased; a
    shorter text is one shingle. Two documents match if their Jaccard similarity is at least ``threshold``, and
    components follow matches transitively. Shingles are compared by their length and a 56-bit hash.

    Null, empty and blank texts have no shingles and match nothing. Rows with the same id share a component,
    whether or not they are duplicates. A row with a null id matches nothing and has a null component. No other
    column is read. Texts are never truncated, and an empty input produces an empty result.

    ``tree_shingles`` is the approximate capacity of one tree, and ``sketch_cells`` is the number of counters
    used to estimate shingle frequencies. Both affect only performance, never the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        column(id_col).cast("long").alias("id"), text_of(text_col).alias("text")
    )
    profiles = stage(
        _build_set_profiles(
            texts,
            _estimate_frequency_ranks(texts, shingle_words, sketch_cells),
            shingle_words,
            exact_threshold,
        )
    )
    valid_profiles = profiles.filter("id is not null and size > 0")
    canonical_ids = stage(
        valid_profiles.groupBy("digest").agg(
            F.min("id").alias("first"), F.min("serial").alias("first_serial")
        )
    )
    with_canonical = valid_profiles.join(no_broadcast(canonical_ids), "digest")

    distinct_sets = with_canonical.filter("serial = first_serial").select(
        col("first").alias("id"), "size", "prefix", "bitmap"
    )
    distinct_sets = stage(distinct_sets)
    members = stage(
        _split_neighbourhoods(
            _build_candidate_groups(distinct_sets, exact_threshold),
            distinct_sets,
            exact_threshold,
            tree_shingles,
        )
    )
    sets = stage(
        _shingle_table(
            texts.join(no_broadcast(members), "id", "left_semi").distinct(),
            shingle_words,
        )
    )
    edges = _similarity_edges(members, sets, exact_threshold, tree_shingles).union(
        with_canonical.select("id", "first")
    )
    components = connected_components(edges).withColumnRenamed("node", "id")
    return profiles.join(components, "id", "left").select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    other_texts: DataFrame | None = None,
    **options,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each component and all rows with a null id.

    Ties on id are broken by the highest row hash. ``other_texts`` contains alternate versions of some
    documents, which are also used for matching. ``options`` are forwarded to
    ``near_duplicate_components``.
    """
    texts = docs.select(column(id_col), column(text_col))
    if other_texts is not None:
        texts = texts.union(other_texts.select(column(id_col), column(text_col)))
    components = near_duplicate_components(
        texts, id_col=id_col, text_col=text_col, **options
    )
    canonical_ids = stage(
        components.filter(column(id_col) == col("component_id"))
        .select("component_id")
        .distinct()
    )
    keyed_docs = docs.select(
        column(id_col).alias("component_id"), struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("component_id").orderBy(xxhash64(to_json("row")).desc())
    )
    deduplicated = (
        keyed_docs.withColumn("place", row_number)
        .filter("place = 1")
        .join(no_broadcast(canonical_ids), "component_id", "left_semi")
    )
    return deduplicated.select("row.*").union(docs.filter(column(id_col).isNull()))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. The lowest byte of a hash is the shingle's byte length."""
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    byte_offsets = counts_to_offsets(
        pc.binary_length(words.vocabulary).to_numpy()[words.ids]
    )

    def hash_shingles(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return hash_windows(hashes, width)[: len(lengths)] << 8 | np.minimum(
            lengths, 255
        ).astype(np.uint64)

    all_shingles = hash_shingles(hashes, byte_offsets[width:] - byte_offsets[:-width])
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if end - start >= width:
            doc_shingles = np.sort(all_shingles[start : end - width + 1])
            yield doc_shingles[
                np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
            ]
        else:
            yield hash_shingles(
                hashes[start:end], byte_offsets[end] - byte_offsets[start:end][:1]
            )


def _cells(shingles: np.ndarray, n_cells: int) -> np.ndarray:
    return ((shingles >> 8) % n_cells).astype(np.int64)


def _estimate_frequency_ranks(texts: DataFrame, width: int, n_cells: int) -> np.ndarray:
    """Count shingles in a fixed-size sketch and rank its cells: 0 for the less frequent half, up to 127 for the rest."""
    n_cells = math.ceil(n_cells / _SKETCH_PARTS) * _SKETCH_PARTS

    def to_batch(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = pa.array([values.tobytes() for values in parts.values()], pa.binary())
        return pa.record_batch(
            [pa.array(list(parts), pa.int64()), counts], names=["part", "counts"]
        )

    def count_shingles(batches: Batches) -> Batches:
        counts = np.zeros(n_cells, np.float32)
        for batch in rebatch_by_text_size(batches):
            shingles = np.concatenate(list(shingle_sets(batch["text"], width)))
            counts += np.bincount(_cells(shingles, n_cells), minlength=n_cells)
        if counts.any():
            yield to_batch(dict(enumerate(np.split(counts, _SKETCH_PARTS))))

    def merge_counts(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for part, counts in iter_rows(batches):
            totals[part] = totals.get(part, 0) + np.frombuffer(
                counts, np.float32
            ).astype(np.int64)
        yield to_batch(totals)

    schema = "part long, counts binary"
    totals = np.zeros((_SKETCH_PARTS, n_cells // _SKETCH_PARTS), np.int64)
    for part, counts in map_batches(
        map_batches(texts, count_shingles, schema).repartition("part"),
        merge_counts,
        schema,
    ).collect():
        totals[part] = np.frombuffer(counts, np.int64)
    cell_ranks = np.searchsorted(np.sort(totals, axis=None), totals.ravel())
    return np.maximum(cell_ranks * 256 // n_cells - 128, 0).astype(np.uint8)


def _build_set_profiles(
    texts: DataFrame, frequency_ranks: np.ndarray, width: int, threshold: Fraction
) -> DataFrame:
    """Compute the size, digest, signature and prefix of each row's shingle set.

    The prefix contains enough of the rarest shingles that any similar set must include one of them.
    Ties in frequency rank are broken by treating longer shingles as rarer.
    """
    ranks = texts.sparkSession.sparkContext.broadcast(frequency_ranks)

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        rank = ranks.value[_cells(shingles, len(ranks.value))].astype(np.uint16)
        order = np.argsort(rank << 8 | ~shingles.astype(np.uint8), kind="stable")
        return shingles[
            order[: len(shingles) - math.ceil(threshold * len(shingles)) + 1]
        ].view(np.int64)

    def compute_profiles(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            sets = list(shingle_sets(batch["text"], width))
            sizes = pa.array(map(len, sets), pa.int64())
            digests = pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            )
            prefixes = pa.array(list(map(select_prefix, sets)), pa.list_(pa.int64()))
            bitmaps = [
                compute_signature(
                    shingles, signature_width(len(shingles), _SMALL_SIGNATURE_BITS)
                ).tobytes()
                for shingles in sets
            ]
            columns = [batch["id"], sizes, digests, prefixes, pa.array(bitmaps)]
            yield pa.record_batch(
                columns, names=["id", "size", "digest", "prefix", "bitmap"]
            )

    profiles = map_batches(
        texts,
        compute_profiles,
        "id long, size long, digest binary, prefix array<long>, bitmap binary",
    )
    return profiles.withColumn("serial", monotonically_increasing_id())


def _build_candidate_groups(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (anchor, size class, id, size) for sets that share a prefix shingle with another id of compatible size.

    The anchor is the smallest id that has the shingle. Near duplicates share many shingles but few anchors,
    so each is replicated to only a few trees.
    """
    size = col("size")
    min_match_size = greatest(floor(size * float(threshold)), lit(1))
    size_classes = sequence(floor(log2(min_match_size)), floor(log2(size)))
    entries = (
        distinct_sets.select(
            "id", "size", "prefix", explode(size_classes).alias("size_class")
        )
        .select("id", "size", "size_class", explode("prefix").alias("shingle"))
        .select(
            "id", "size", "size_class", xxhash64("shingle", "size_class").alias("key")
        )
    )
    id_ranges = entries.groupBy("key").agg(
        F.min("id").alias("anchor"), F.max("id").alias("last")
    )
    anchors = no_broadcast(stage(id_ranges.filter("anchor < last").drop("last")))
    return stage(
        entries.join(anchors, "key")
        .select("anchor", "size_class", "id", "size")
        .distinct()
    )


def _split_neighbourhoods(
    members: DataFrame,
    distinct_sets: DataFrame,
    threshold: Fraction,
    tree_shingles: int,
) -> DataFrame:
    """Split each candidate group into clusters of similar signatures, each with its own anchor.

    Most candidates only share a passage and are pruned here, at a twentieth of the cost of shuffling their sets.
    Groups too large even for a signature-only tree pass through unchanged.
    """

    def split_groups(batches: Batches) -> Iterator[tuple[int, int, int]]:
        for _, rows in groupby(iter_rows(batches), key=lambda row: row[:2]):
            _, _, ids, sizes, bitmaps = zip(*rows)
            signatures = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
            anchors = cluster_signatures(signatures, sizes, ids, threshold).tolist()
            cluster_sizes = Counter(anchor for anchor, _ in set(zip(anchors, ids)))
            yield from (
                row for row in zip(anchors, ids, sizes) if cluster_sizes[row[0]] > 1
            )

    group_keys = ["anchor", "size_class"]
    weight = F.sum(col("size") * _SMALL_SIGNATURE_BITS / 16 + _MEMBER_WEIGHT)
    oversized = stage(
        members.groupBy(*group_keys)
        .agg(weight.alias("weight"))
        .filter(col("weight") > tree_shingles)
    )
    with_signatures = (
        members.drop("size")
        .join(oversized, group_keys, "left_anti")
        .join(no_broadcast(distinct_sets), "id")
    )
    trees = (
        with_signatures.select(*group_keys, "id", "size", "bitmap")
        .repartition(*group_keys)
        .sortWithinPartitions(*group_keys)
    )
    unsplit = members.join(oversized, group_keys, "left_semi").select(
        "anchor", "id", "size"
    )
    split = map_batches(
        trees,
        lambda batches: to_long_batches(
            split_groups(batches), ["anchor", "id", "size"]
        ),
        "anchor long, id long, size long",
    )
    return split.union(unsplit).distinct()


def _shingle_table(texts: DataFrame, width: int) -> DataFrame:
    def compute_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            sets = [
                shingles.tobytes() for shingles in shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch(
                [batch["id"], pa.array(sets, pa.binary())], names=["id", "shingles"]
            )

    return map_batches(texts, compute_shingles, "id long, shingles binary").filter(
        length("shingles") > 0
    )


def _similarity_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction, tree_shingles: int
) -> DataFrame:
    """Return enough edges to connect the similar members of every candidate group.

    A group too large for one tree is hash-partitioned into blocks, with the anchor replicated to each. This
    resolves the anchor's near duplicates in one pass. The remaining members are then compared with every block.
    """
    anchor = col("anchor")
    n_blocks = col("blocks")
    n_unmatched_blocks = col("stray_blocks")
    required_blocks = least(
        ceil(F.sum(col("size") + _MEMBER_WEIGHT) / tree_shingles), count("*")
    )

    def assign_block(n_blocks: Column) -> Column:
        return pmod(xxhash64("id"), n_blocks)

    def list_blocks(n_blocks: Column) -> Column:
        return sequence(lit(0), n_blocks - 1)

    oversized = stage(
        members.groupBy(anchor)
        .agg(required_blocks.alias("blocks"))
        .filter(n_blocks > 1)
    )
    members = members.join(oversized, "anchor", "left").fillna(1, ["blocks"])
    tree_ids = when(col("id") == anchor, list_blocks(n_blocks)).otherwise(
        array(assign_block(n_blocks))
    )
    assignments = members.select(
        anchor, explode(tree_ids).alias("tree"), "id", col("id").alias("root")
    )
    roots = stage(_find_tree_roots(assignments, sets, threshold))
    if oversized.isEmpty():
        return roots.select("id", "root")

    oversized_members = (
        members.filter(n_blocks > 1).join(roots, ["anchor", "id"]).distinct()
    )
    unmatched = oversized_members.filter(col("root") != anchor)
    pending_groups = stage(
        unmatched.groupBy(anchor).agg(required_blocks.alias("stray_blocks"))
    )
    grid_rows = unmatched.join(pending_groups, "anchor").withColumns(
        {"row": assign_block(n_unmatched_blocks), "col": explode(list_blocks(n_blocks))}
    )
    grid_cols = oversized_members.join(pending_groups, "anchor").withColumns(
        {"row": explode(list_blocks(n_unmatched_blocks)), "col": assign_block(n_blocks)}
    )
    grid = grid_rows.unionByName(grid_cols).select(
        anchor, (col("row") * n_blocks + col("col")).alias("tree"), "id", "root"
    )
    return roots.union(_find_tree_roots(grid, sets, threshold)).select("id", "root")


def _find_tree_roots(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build and traverse a signature tree per (anchor, tree), labelling each member with its smallest reachable root."""

    def assign_roots(batches: Batches) -> Iterator[tuple[int, int, int]]:
        for _, members in groupby(iter_rows(batches), key=lambda row: row[:2]):
            anchors, _, ids, labels, shingles = zip(*members)
            tokens = [np.frombuffer(packed, np.uint64) for packed in shingles]
            yield from zip(
                anchors, ids, cluster_similar_sets(tokens, labels, threshold).tolist()
            )

    trees = assignments.join(no_broadcast(sets), "id").select(
        "anchor", "tree", "id", "root", "shingles"
    )
    return map_batches(
        trees.repartition("anchor", "tree").sortWithinPartitions("anchor", "tree"),
        lambda batches: to_long_batches(
            assign_roots(batches), ["anchor", "id", "root"]
        ),
        "anchor long, id long, root long",
    )
