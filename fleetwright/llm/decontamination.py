"""Find passages of benchmark questions and answers in a corpus, with an Aho-Corasick automaton."""

import math
import re
from collections.abc import Sequence
from functools import cached_property, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)

from fleetwright.llm.frames import (
    ascii_lower,
    column,
    extend,
    extend_from,
    let,
    stage,
    make_text_udf,
    text_of,
)
from fleetwright.llm.words import merge_ranges

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMAL_BYTES = bytes(
    byte if re.match(_WORD, chr(byte)) else 0x20 for byte in range(256)
).lower()

_NUM_SALTS = 1024

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_FINDING_SCHEMA = f"n_words long, n_hit long, contaminated boolean, item_ids array<string>, spans {_SPANS_SCHEMA}"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "contaminated": pa.bool_(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    max_automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the words in each document that are part of a ``window``-word n-gram from a benchmark item.

    Matching ignores ASCII case and punctuation. Each of ``item_text_cols`` (e.g. question and answer) is
    matched separately; a text shorter than ``window`` must match in full. Returns every row of ``docs``,
    including duplicates, with these columns added or replaced:

    - ``n_words``, ``n_hit`` and ``contaminated``: word count, flagged word count, and whether any are flagged;
    - ``item_ids``: matched item ids, as sorted strings. An item with a null id flags words but is not listed;
    - ``spans``: ranges of flagged words, as word indices and as ``text[start:end]`` offsets into the original.

    Null and empty texts have no words in either input, and an empty benchmark flags nothing. Texts are never
    truncated, and an empty ``docs`` produces an empty result.

    The corpus is read once with no shuffle, unless the n-grams exceed ``max_automaton_bytes`` (a worker needs
    about 60 times that much memory). In that case they are sharded and the corpus is scanned once per shard.
    Intermediate scans store only their matches, which the final scan merges in.
    """
    spark, text = docs.sparkSession, text_of(text_col)
    ngrams = stage(_windows(benchmark, window, item_id_col, item_text_cols))
    total_bytes = (
        ngrams.agg(F.sum(octet_length(concat_ws(" ", "words", "item_id")))).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / max_automaton_bytes)
    no_matches = array().cast("array<string>"), array().cast(_SPANS_SCHEMA)

    def scan_shard(shard: int, item_ids: Column, spans: Column) -> Column:
        shard_ngrams = ngrams.filter(
            pmod(xxhash64("words", "item_id"), lit(n_shards)) == shard
        )
        scanner = spark.sparkContext.broadcast(
            _ContaminationScanner([tuple(row) for row in shard_ngrams.collect()])
        )
        return make_text_udf(
            spark, lambda *columns: scanner.value.scan(*columns), _FINDING_SCHEMA
        )(text, item_ids, spans)

    if n_shards == 1:
        return extend(docs, scan_shard(0, *no_matches))
    # Identical texts have identical matches. Salt the join key with a row hash so that duplicates don't cause skew.
    row = struct(*map(column, docs.columns))
    join_keys = {
        "digest": sha2(text, 256),
        "salt": pmod(F.hash(to_json(row)), lit(_NUM_SALTS)),
    }
    key_cols = [value.alias(name) for name, value in join_keys.items()]
    scans = (
        docs.select(*key_cols, inline(array(scan_shard(shard, *no_matches))))
        for shard in range(1, n_shards)
    )
    matches = [stage(scanned.filter("contaminated")) for scanned in scans]
    aggs = [flatten(collect_set(name)).alias(name) for name in ("item_ids", "spans")]

    def scan_and_merge(prior: Column) -> Column:
        return scan_shard(
            0,
            coalesce(prior["item_ids"], no_matches[0]),
            coalesce(prior["spans"], no_matches[1]),
        )

    return extend_from(
        docs,
        reduce(DataFrame.union, matches).groupBy(*join_keys).agg(*aggs),
        join_keys,
        scan_and_merge,
    )


def _windows(
    benchmark: DataFrame, width: int, id_col: str, text_cols: Sequence[str]
) -> DataFrame:
    texts = benchmark.select(
        column(id_col).cast("string").alias("item_id"),
        explode(array(*map(text_of, text_cols))).alias("text"),
    )

    def build_ngrams(words):
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )

    ngrams = let(
        regexp_extract_all(ascii_lower(col("text")), lit(_WORD), 0), build_ngrams
    )
    return (
        texts.select(explode(ngrams).alias("words"), "item_id")
        .filter(col("words") != "")
        .distinct()
    )


class _ContaminationScanner:
    """Aho-Corasick matcher over broadcast (n-gram, item id) pairs. Each worker builds the automaton once."""

    def __init__(self, ngrams: list[tuple[str, str | None]]):
        self._windows = ngrams

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        item_ids_by_ngram: dict[str, set[str | None]] = {}
        for ngram, item_id in self._windows:
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
        automaton = ahocorasick.Automaton()
        for ngram, item_ids in item_ids_by_ngram.items():
            tokens = ngram.encode().split()
            automaton.add_word(
                _pad_with_spaces(tokens), (len(tokens), frozenset(item_ids - {None}))
            )
        automaton.make_automaton()
        return automaton

    def scan(self, texts: pa.Array, item_ids: pa.Array, spans: pa.Array) -> pa.Array:
        """Scan each text and merge its matches with the item ids and spans from earlier shards."""
        rows = zip(
            texts.cast(pa.large_binary()).to_pylist(),
            item_ids.to_pylist(),
            spans.to_pylist(),
        )
        return pa.array([self._finding(*row) for row in rows], _FINDING_ARROW_TYPE)

    def _finding(self, text: bytes, item_ids: list[str], spans: list[dict]) -> tuple:
        words = text.translate(_NORMAL_BYTES).split()
        normalized = _pad_with_spaces(words)
        matches = [(span["first_word"], span["end_word"]) for span in spans]
        matched_id_sets = set()
        end_word = 0
        prev_offset = 0
        for end_offset, (length, ngram_item_ids) in (
            self._automaton.iter(normalized) if self._windows else ()
        ):
            end_word += normalized.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            matches.append((end_word - length, end_word))
            matched_id_sets.add(ngram_item_ids)
        word_ranges = merge_ranges(matches)
        word_offsets = (
            [word.span() for word in re.finditer(_WORD, text.decode())]
            if word_ranges
            else []
        )
        merged_spans = [
            (first, end, word_offsets[first][0], word_offsets[end - 1][1])
            for first, end in word_ranges
        ]
        n_hit = sum(end - first for first, end in word_ranges)
        return (
            len(words),
            n_hit,
            n_hit > 0,
            sorted(set(item_ids).union(*matched_id_sets)),
            merged_spans,
        )


def _pad_with_spaces(words: list[bytes]) -> str:
    """Join words with a space on both sides so that only whole words match. Each byte decodes to one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")
