"""Tokenize documents and pack them into as few training sequences as possible."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from fleetwright.llm.frames import (
    Batches,
    column,
    map_batches,
    stage,
    text_of,
    rebatch_by_text_size,
)
from fleetwright.llm.packing_plan import PackingPattern, plan_sequences
from fleetwright.llm.tokenizer_files import ChunkCache, Chunker, read_tokenizer
from fleetwright.llm.words import (
    Words,
    counts_to_offsets,
    run_indices_and_positions,
    utf8_bytes,
)

_ID_TYPE = np.dtype("<u4")
_PLAIN_WORD = re.compile("[ \n][0-9A-Za-zÀ-ÿ]+[.,]?")
_WORDS_PER_CALL = 200
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only the id and text columns are read. A null or empty text yields just the end token.
    Every row is treated as a document, including duplicates and null ids. Empty input produces no pieces.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            ids, offsets = _get_encoder(definition.value).encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            doc_indices, piece_indices = run_indices_and_positions(
                -(-doc_lengths // capacity)
            )
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(counts_to_offsets(lengths) * _ID_TYPE.itemsize),
                pa.py_buffer(ids),
            ]
            pieces = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            ).cast(pa.binary())
            columns = [
                batch["id"].take(doc_indices),
                piece_indices.astype(np.int32),
                piece_indices * capacity,
                lengths,
                pieces,
            ]
            yield pa.record_batch(
                columns, names=["id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(column(id_col).alias("id"), text_of(text_col).alias("text"))
    schema = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return map_batches(texts, tokenize_batches, schema).withColumnRenamed("id", id_col)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    key_cols: tuple[str, ...] = ("doc_id", "piece"),
    length_col: str = "length",
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, replacing existing columns of those names.

    Sequences are filled contiguously from offset 0 and hold at most ``capacity`` tokens. Duplicate rows get
    separate slots. Pieces of equal length are placed in an order determined by ``key_cols``. Pieces whose
    length is null, non-positive or above the capacity get nulls. Empty input produces empty output.

    Only the length histogram is collected to the driver. The resulting plan, whose size depends only on the
    capacity, is broadcast, and the n-th piece of each length is assigned to the n-th slot for that length.
    """
    spark = pieces.sparkSession
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in _PLACEMENT_COLUMNS
    ]
    valid_length = (
        when(column(length_col).between(1, capacity), column(length_col))
        .otherwise(0)
        .cast("long")
    )
    rows = stage(
        pieces.select(
            struct(*map(column, passthrough_cols)).alias("row"),
            valid_length.alias("length"),
            # Distinguishes duplicate rows. It is materialized so that retried tasks see the same values.
            monotonically_increasing_id().alias("serial"),
        )
    )
    counts = dict(rows.groupBy("length").count().collect())
    patterns = plan_sequences(
        {length: n for length, n in sorted(counts.items()) if length}, capacity
    )
    slot_cols = [
        "length",
        "first_rank",
        "end_rank",
        "each",
        "first_sequence",
        "first_offset",
    ]
    slots = pa.table(
        list(
            np.array(list(_iter_pattern_slots(patterns)), np.int64)
            .reshape(-1, len(slot_cols))
            .T
        ),
        names=slot_cols,
    )
    slots = broadcast(
        spark.createDataFrame(slots).withColumnRenamed("length", "slot_length")
    )

    ranked = _rank_within_length(rows, counts, [col("row")[name] for name in key_cols])
    assigned = ranked.join(
        slots,
        expr("length = slot_length and rank >= first_rank and rank < end_rank"),
        "left",
    )
    return assigned.select(
        "row.*",
        expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' start offsets as ``boundaries``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("boundaries")
    )


def _iter_pattern_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield each length in each pattern with its rank range, pieces per sequence, first sequence and first offset."""
    next_rank, first_sequence = Counter(), 0
    for pieces, n_sequences in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_sequences, count, first_sequence, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences


def _rank_within_length(
    df: DataFrame, counts: dict[int, int], order: list[Column]
) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are salted into separately ranked shards to avoid skew."""
    spark = df.sparkSession
    shard_size = (
        sum(counts.values())
        // (4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
        + 1
    )
    lengths, piece_counts = np.array(list(counts.items()), np.int64).reshape(-1, 2).T
    shard_counts = spark.createDataFrame(
        pa.table({"length": lengths, "shares": piece_counts // shard_size + 1})
    )
    salted = df.join(broadcast(shard_counts), "length").withColumn(
        "share", pmod(xxhash64("serial"), "shares")
    )
    # The offsets table is small: one row per length plus at most four per shuffle partition.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    offsets = stage(
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", rank_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "share").orderBy(*order, "serial")
    )
    numbered = salted.withColumn("number", row_number).join(
        broadcast(offsets), ["length", "share"]
    )
    return numbered.select(
        "row", "length", (col("before") + col("number") - 1).alias("rank")
    )


class _CachingEncoder:
    """Encodes each distinct chunk once. Falls back to whole texts if tokens can span chunk boundaries."""

    _PROBE = (
        "One of the  words, it's said:\n\n  (twice) more than 12.5%!\tÉté? So... end. "
    )

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._chunker = Chunker([token.content for token in added_tokens])
        self._cache = ChunkCache(self._encode_each)
        self._chunks_are_safe = not any(
            token.lstrip or token.rstrip for token in added_tokens
        )
        probe = self._chunker.split(pa.array([self._PROBE]))
        chunked_ids = b"".join(
            self._encode_each(probe.vocabulary.take(probe.ids).to_pylist())
        )
        self._chunks_are_safe &= chunked_ids == self._encode_one(self._PROBE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        whole_texts = Words(texts, np.arange(len(texts)), np.arange(len(texts) + 1))
        chunks = self._chunker.split(texts) if self._chunks_are_safe else whole_texts
        encoded = self._cache.values(
            chunks.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        data, offsets = utf8_bytes(
            pa.array(encoded, pa.large_binary()).take(chunks.ids)
        )
        return data.view(_ID_TYPE), offsets[chunks.offsets] // _ID_TYPE.itemsize

    def _encode_each(self, chunks: list[str]) -> list[bytes]:
        """Encode each chunk. Plain words are encoded in batches and split by token offset, which halves the cost."""
        plain_words = (
            list(filter(_PLAIN_WORD.fullmatch, chunks)) if self._chunks_are_safe else []
        )
        encoded = {}
        for batch_start in range(0, len(plain_words), _WORDS_PER_CALL):
            words = plain_words[batch_start : batch_start + _WORDS_PER_CALL]
            tokens = self._tokenizer.encode("".join(words), add_special_tokens=False)
            ids = np.array(tokens.ids, _ID_TYPE).tobytes()
            ends = np.searchsorted(
                [end for _, end in tokens.offsets],
                np.cumsum(list(map(len, words))),
                side="right",
            )
            byte_offsets = [0, *(ends * _ID_TYPE.itemsize).tolist()]
            encoded.update(
                zip(words, (ids[start:end] for start, end in pairwise(byte_offsets)))
            )
        return [encoded.get(chunk) or self._encode_one(chunk) for chunk in chunks]

    def _encode_one(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, _ID_TYPE
        ).tobytes()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
