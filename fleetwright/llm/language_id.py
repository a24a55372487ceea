"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, "HeLI").

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its known n-grams, using the highest order with a match. A text's score is the sum over its words.

The model is an unpruned table that grows with the corpus. Its most frequent words are broadcast, so most of a
text is scored map-side. The remaining words are deduplicated and joined to the table.
"""

import math
import sys
import unicodedata
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    exp,
    inline,
    length,
    lit,
    log,
    max_by,
    md5,
    rint,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from fleetwright.llm.frames import (
    Batches,
    column,
    extend,
    extend_from,
    no_broadcast,
    keeps_only_its_result,
    map_batches,
    stage,
    text_of,
    rebatch_by_text_size,
)
from fleetwright.llm.words import (
    CharacterNgrams,
    Words,
    code_points,
    hash_strings,
    counts_to_offsets,
    run_sums,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# Word features have order 0; character n-gram features have order n.
_WORD_ORDER = 0
# Flags combining marks, which are not letters but still belong to the surrounding word.
_COMBINING_MARK_FLAG = 1 << 31
# Gains are summed as fixed-point integers, so the result is independent of partitioning and summation order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A sorted list of languages and a table of ``uses`` and ``gains`` keyed by ``order`` and ``feature``.

    ``gains`` has one entry per language: the feature's log frequency minus that of an unseen feature.
    """

    languages: list[str]
    max_ngram: int
    features: DataFrame


def train_language_model(
    docs: DataFrame, max_ngram: int = 5, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train a model by counting words and their n-grams of up to ``max_ngram`` characters in all labeled rows.

    Words are lowercased runs of letters. Duplicate rows are counted, null texts have no words, and no counts are
    pruned. Raises ``ValueError`` above ``MAX_LANGUAGES`` languages, as ``lang_col`` is then likely the wrong column.
    """
    texts = docs.select(
        column(lang_col).cast("string").alias("lang"), text_of(text_col).alias("text")
    )
    words = map_batches(
        texts.filter(col("lang").isNotNull()),
        _count_words,
        "lang string, text string, count long",
    )
    words = stage(words.groupBy("lang", "text").agg(F.sum("count").alias("count")))
    languages = sorted(
        row.lang for row in words.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    return LanguageModel(
        languages, max_ngram, _build_feature_table(words, languages, max_ngram)
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_gains: int = 2_000_000,
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1 to every row, replacing existing columns of those names.

    Predictions use the full text and nothing else. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model has no languages. Ties go to the language that sorts first. Duplicate rows are
    preserved. The id may be null; it only salts the key so that identical texts are spread across tasks.

    At most ``broadcast_gains`` model values are broadcast. This affects performance only, not the result.
    """
    if not model.languages:
        return extend(docs, _prediction_struct(lit(UNDETERMINED), lit(0.0)))
    key_col = f"key_{uuid.uuid4().hex}"
    join_key = unhex(md5(concat_ws(" ", F.hash(column(id_col)), text_of(text_col))))
    predictions = _predict(
        docs.select(join_key.alias("key"), text_of(text_col).alias("text")),
        model,
        broadcast_gains,
    )
    keyed_docs = docs.select("*", join_key.alias(key_col))
    return extend_from(
        keyed_docs, predictions, {"key": col(key_col)}, lambda row: row["prediction"]
    ).drop(key_col)


def _prediction_struct(language: Column, score: Column) -> Column:
    return struct(language.alias("lang_pred"), score.alias("score"))


def _per_language_array(
    languages: Sequence[str], value_fn: Callable[[int], Column]
) -> Column:
    return array(*map(value_fn, range(len(languages)))).cast("array<long>")


def _build_feature_table(
    words: DataFrame, languages: list[str], max_ngram: int
) -> DataFrame:
    """Compute each feature's gains. Unseen features are smoothed to half the lowest frequency of their order."""
    features = map_batches(
        words,
        partial(_count_features, max_ngram=max_ngram),
        "lang string, order long, feature long, count long",
    )
    lang_counts = _per_language_array(
        languages, lambda i: F.sum(when(col("lang") == languages[i], col("count")))
    )
    counts = stage(
        features.groupBy("order", "feature").agg(
            F.sum("count").alias("uses"), lang_counts.alias("counts")
        )
    )
    agg_exprs = [
        _per_language_array(languages, lambda i: agg_fn(col("counts")[i]))
        for agg_fn in (F.sum, F.min)
    ]
    baselines = lit(None).cast("array<double>")
    for order, totals, min_counts in counts.groupBy("order").agg(*agg_exprs).collect():
        unseen_freq = (
            min(count / total for count, total in zip(min_counts, totals) if total) / 2
        )
        order_baselines = lit(
            [math.log((total or 1) * unseen_freq) for total in totals]
        )
        baselines = when(col("order") == order, order_baselines).otherwise(baselines)

    def compute_gain(count: Column, baseline: Column) -> Column:
        return coalesce(
            rint((log(count) - baseline) * _FIXED_POINT_SCALE).cast("long"), lit(0)
        )

    return counts.select(
        "order",
        "feature",
        "uses",
        zip_with("counts", baselines, compute_gain).alias("gains"),
    )


@keeps_only_its_result
def _predict(texts: DataFrame, model: LanguageModel, broadcast_gains: int) -> DataFrame:
    """Return the most likely language and its normalized likelihood for each distinct ``key``."""
    common_words = texts.sparkSession.sparkContext.broadcast(
        _CommonWords.of(model, broadcast_gains)
    )
    partial_scores = map_batches(
        texts,
        lambda batches: map(common_words.value.tally, rebatch_by_text_size(batches)),
        "key binary, n_words long, gains array<long>, rare array<struct<text: string, uses: long>>",
    )
    partial_scores = stage(partial_scores.dropDuplicates(["key"]))
    rare_words = partial_scores.select("key", inline("rare")).withColumn(
        "word", xxhash64("text")
    )
    rare_scores = (
        rare_words.join(
            no_broadcast(
                _score_words_with_backoff(
                    rare_words.select("word", "text").distinct(), model
                )
            ),
            "word",
        )
        .groupBy("key")
        .agg(
            _per_language_array(
                model.languages, lambda i: F.sum(col("gains")[i] * col("uses"))
            ).alias("rest")
        )
    )
    totals = coalesce(zip_with("gains", "rest", lambda x, y: x + y), "gains")
    scored = partial_scores.join(no_broadcast(rare_scores), "key", "left").withColumn(
        "totals", totals
    )
    best_score = col("best")
    language = lit(model.languages)[array_position("totals", best_score) - 1]
    normalizer = aggregate(
        "totals",
        lit(0.0),
        lambda acc, total: acc + exp((total - best_score) / _FIXED_POINT_SCALE),
    )
    prediction = when(col("n_words") > 0, _prediction_struct(language, 1 / normalizer))
    prediction = prediction.otherwise(_prediction_struct(lit(UNDETERMINED), lit(0.0)))
    return scored.withColumn("best", array_max("totals")).select(
        "key", prediction.alias("prediction")
    )


def _score_words_with_backoff(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up the ``gains`` of each ``word``, backing off to the mean over its longest known n-grams.

    Few words remain unmatched after the highest n-gram order, so all lower orders share a single join.
    """
    mean_gains = _per_language_array(
        model.languages, lambda i: rint(F.sum(col("gains")[i]) / F.count("*"))
    )
    scored_dfs = []
    for orders in filter(
        None, ([_WORD_ORDER], [model.max_ngram], list(range(1, model.max_ngram)))
    ):
        words = stage(
            words.join(no_broadcast(scored_dfs[-1]), "word", "left_anti")
            if scored_dfs
            else words
        )
        features = map_batches(
            words,
            partial(_explode_features, orders=orders),
            "word long, order long, feature long",
        )
        matched = features.join(
            no_broadcast(model.features.filter(col("order").isin(orders))),
            ["order", "feature"],
        )
        word_scores = matched.groupBy("word", "order").agg(mean_gains.alias("gains"))
        if len(orders) > 1:
            word_scores = word_scores.groupBy("word").agg(
                max_by("gains", "order").alias("gains")
            )
        scored_dfs.append(stage(word_scores.select("word", "gains")))
    return reduce(DataFrame.union, scored_dfs)


@dataclass(frozen=True)
class _CommonWords:
    """Lookup table for a model's most frequent words: sorted hashes, with one row of gains per hash."""

    hashes: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, model: LanguageModel, max_gains: int) -> "_CommonWords":
        """Bucket words by the bit length of their count and keep the top buckets that fully fit in ``max_gains``."""
        n_langs = len(model.languages)
        words = model.features.filter(col("order") == _WORD_ORDER).withColumn(
            "digits", length(F.bin("uses"))
        )
        histogram = dict(
            sorted(words.groupBy("digits").count().collect(), reverse=True)
        )
        top_buckets = [
            bits
            for bits, n in zip(histogram, accumulate(histogram.values()))
            if n * n_langs <= max_gains
        ]
        table = (
            words.filter(col("digits").isin(top_buckets))
            .select("feature", "gains")
            .toArrow()
            .sort_by("feature")
        )
        return cls(
            table["feature"].to_numpy(),
            pc.list_flatten(table["gains"]).to_numpy().reshape(-1, n_langs),
        )

    def tally(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """For each text, sum the gains of its common words and list the remaining words with their counts."""
        words = Words.split(_normalize_texts(batch["text"]))
        _, hashes = _extract_features(words.vocabulary, _WORD_ORDER)
        row_indices = np.searchsorted(self.hashes, hashes)
        is_common = np.searchsorted(self.hashes, hashes, side="right") > row_indices
        gains = np.zeros((self.gains.shape[1], len(hashes)), np.int64)
        gains[:, is_common] = self.gains[row_indices[is_common]].T
        sums = np.stack(
            [run_sums(lang_gains[words.ids], words.offsets) for lang_gains in gains],
            axis=1,
        )

        is_rare = ~is_common[words.ids]
        text_indices = np.repeat(np.arange(len(batch)), words.counts)[is_rare]
        pairs, counts = np.unique(
            text_indices << 32 | words.ids[is_rare], return_counts=True
        )
        entries = pa.StructArray.from_arrays(
            [words.vocabulary.take(pairs & 0xFFFFFFFF), counts], ["text", "uses"]
        )
        rare_words = pa.ListArray.from_arrays(
            np.searchsorted(pairs >> 32, np.arange(len(batch) + 1)), entries
        )
        common_gains = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(gains), sums.ravel()
        )
        return pa.record_batch(
            [batch["key"], words.counts, common_gains, rare_words],
            names=["key", "n_words", "gains", "rare"],
        )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters, flags combining marks and maps the rest to spaces."""

    def normalize_char(character: str) -> int:
        if character.isalpha():
            return ord(character.lower()[0])
        return (
            ord(character) | _COMBINING_MARK_FLAG
            if unicodedata.category(character)[0] == "M"
            else ord(" ")
        )

    return np.fromiter(
        map(normalize_char, map(chr, range(sys.maxunicode + 1))), np.uint32
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ``texts`` and replace everything except letters and their combining marks with spaces."""
    characters, lengths = code_points(texts)
    normalized = np.insert(
        _build_lowercase_table()[characters], counts_to_offsets(lengths)[:-1], ord("\n")
    )
    marks = np.flatnonzero(normalized >= _COMBINING_MARK_FLAG)
    bases = np.maximum.accumulate(
        np.where(np.diff(marks, prepend=-1) > 1, marks - 1, 0)
    )
    normalized[marks] = np.where(
        normalized[bases] > ord(" "), normalized[marks] - _COMBINING_MARK_FLAG, ord(" ")
    )
    return pa.array(
        normalized.tobytes().decode("utf-32-le").split("\n")[1:], pa.string()
    )


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of the given order as (word indices, feature hashes)."""
    if order == _WORD_ORDER:
        return np.arange(len(words)), hash_strings(words).view(np.int64)
    word_indices, hashes = CharacterNgrams(words).of_length(order)
    return word_indices, hashes.view(np.int64)


def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        for lang in batch["lang"].unique():
            words = Words.split(
                _normalize_texts(batch["text"].filter(pc.equal(batch["lang"], lang)))
            )
            columns = [
                pa.repeat(lang, len(words.vocabulary)),
                words.vocabulary,
                np.bincount(words.ids),
            ]
            yield pa.record_batch(columns, names=["lang", "text", "count"])


def _count_features(batches: Batches, max_ngram: int) -> Batches:
    for batch in rebatch_by_text_size(batches):
        for order in range(max_ngram + 1):
            word_indices, features = _extract_features(batch["text"], order)
            counts = pa.table(
                {
                    "lang": batch["lang"].take(word_indices),
                    "feature": features,
                    "n": batch["count"].take(word_indices),
                }
            )
            sums = counts.group_by(["lang", "feature"], use_threads=False).aggregate(
                [("n", "sum")]
            )
            columns = [
                sums["lang"],
                np.full(len(sums), order),
                sums["feature"],
                sums["n_sum"],
            ]
            yield from pa.table(
                columns, names=["lang", "order", "feature", "count"]
            ).to_batches()


def _explode_features(batches: Batches, orders: Sequence[int]) -> Batches:
    for batch in rebatch_by_text_size(batches):
        for order in orders:
            word_indices, features = _extract_features(batch["text"], order)
            columns = [
                batch["word"].take(word_indices),
                np.full(len(word_indices), order),
                features,
            ]
            yield pa.record_batch(columns, names=["word", "order", "feature"])
