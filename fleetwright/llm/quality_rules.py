"""Reject documents whose statistics are outliers for their language and source. Runs entirely in the JVM.

Fixed thresholds suit one kind of text at best: code is full of symbols and German has long words. Only two
rules are therefore fixed. Beyond those, documents are compared with the distribution of their own language and
source, using robust estimates that tolerate a substantial fraction of low-quality documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    explode,
    get,
    least,
    lit,
    log,
    max_by,
    regexp_count,
    regexp_extract_all,
    rint,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from fleetwright.llm.frames import (
    column,
    extend,
    keeps_only_its_result,
    let,
    skew_join,
    stage,
    text_of,
)
from fleetwright.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from fleetwright.llm.words import WORD_PATTERN

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]

# Minimum standard deviation per ``statistic_vector`` component: variation that is normal even in the most uniform source.
MIN_STDDEVS = (0.5, 0.05, 0.03, 0.15, 0.1)
# Components are quantized to this many steps per unit, which bounds their cardinality and keeps their sums exact.
_GRID = 256


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over each full text, overwriting any columns with those names.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by five-word windows that occur more than once in the text. All are 0 for null or empty text.
    Each row is processed independently, with time and memory roughly linear in its length.
    """
    text = text_of(text_col)

    def compute_statistics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = [
            size(words),
            F.length(array_join(words, "")),
            regexp_count(text, lit(SYMBOLS)),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            when(size(words) > REPEAT_WINDOW, _count_repeated_words(words)).otherwise(
                0
            ),
        ]
        return struct(
            *[count.cast("long").alias(name) for count, name in zip(counts, STATISTICS)]
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return extend(
        docs,
        let(struct(words.alias("words"), lines.alias("lines")), compute_statistics),
    )


def fails_base_rules() -> Column:
    """Return a predicate on the ``STATISTICS`` columns: fewer than ten words, or over 20% in repeated windows."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def statistic_vector() -> Column:
    """Transform the ``STATISTICS`` columns into a feature vector that is roughly Gaussian for ordinary text.

    The components are the logarithms of the word count and mean word length, and the square roots of the
    symbol, duplicate-line and repeated-word ratios.
    """

    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(numerator, denominator)

    components = [
        log("n_words"),
        log(ratio("word_chars", "n_words")),
        sqrt(ratio("n_symbols", "word_chars")),
        sqrt(ratio("n_dup_lines", "n_lines")),
        sqrt(ratio("n_repeat_words", "n_words")),
    ]
    return array(*[rint(component * _GRID) / _GRID for component in components])


def apply_quality_rules(
    doc_stats: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    support: float = 0.75,
    quantile: float = 0.999,
    min_group_size: int = 50,
) -> DataFrame:
    """Add ``base_failed``, the Mahalanobis ``distance`` and ``kept`` to rows that have the ``STATISTICS`` columns.

    Estimates are fitted on all documents that pass the base rules. Such a document is kept if its squared
    distance is less than or equal to the chi-square threshold for ``quantile``. The estimate is robust to an
    outlier fraction of up to ``1 - support`` per group. Documents are deduplicated by group and statistics
    before fitting, so that duplicate rows and mass copies cannot dominate the estimate.

    A group smaller than ``min_group_size`` falls back to its parent group, dropping the last of ``group_cols``
    each time, up to the whole table. If that is also too small, only the base rules apply. The distance is null
    in that case and for rows that fail the base rules. Null is a valid grouping key. All rows are returned, and
    existing columns with the output names are overwritten. ``doc_stats`` is read several times, so stage it first.
    """
    group_key = array(*[column(name).cast("string") for name in group_cols]).cast(
        "array<string>"
    )
    rows = doc_stats.select(
        struct("*").alias("row"),
        group_key.alias("group"),
        array(*STATISTICS).alias("statistics"),
        when(~fails_base_rules(), statistic_vector()).alias("x"),
    )
    estimates = _fit_group_estimates(
        rows.drop("row"), len(group_cols), support, min_group_size
    )
    squared_distance = squared_mahalanobis_distance(F.col("x"), len(MIN_STDDEVS))
    is_inlier = coalesce(
        squared_distance <= chi_square_quantile(quantile, len(MIN_STDDEVS)), lit(True)
    )
    passes_base_rules = F.col("x").isNotNull()
    new_cols = {
        "base_failed": ~passes_base_rules,
        "distance": sqrt(squared_distance),
        "kept": passes_base_rules & is_inlier,
    }
    input_cols = [
        F.col("row")[name].alias(name)
        for name in doc_stats.columns
        if name.lower() not in new_cols
    ]
    return skew_join(rows, estimates, ["group"], "rows").select(
        *input_cols, *[col.alias(name) for name, col in new_cols.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting the windows so that duplicates are adjacent."""

    def build_window(start: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the entire word array for every window.
        return concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_windows(windows: Column) -> Column:
        indexed = transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(
            let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
        )

    return let(
        transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_window),
        count_from_windows,
    )


@keeps_only_its_result
def _fit_group_estimates(
    rows: DataFrame, depth: int, support: float, min_group_size: int
) -> DataFrame:
    """Return each group's row count (``rows``) and the estimate from its finest rollup level with enough data."""
    scopes = explode(
        array(*[F.slice("group", 1, length) for length in range(depth + 1)])
    )
    distinct_stats = stage(rows.groupBy("group", "statistics", "x").count())
    groups = stage(distinct_stats.groupBy("group").agg(F.sum("count").alias("rows")))
    vectors = (
        distinct_stats.filter(F.col("x").isNotNull())
        .select(scopes.alias("group"), "x")
        .groupBy("group", "x")
    )
    fitted = fit_robust_estimates(
        stage(vectors.agg(F.count("*").alias("weight"))), MIN_STDDEVS, support
    )
    fitted = stage(
        fitted.filter(F.col("size") >= min_group_size).withColumnRenamed(
            "group", "scope"
        )
    )
    finest_level_aggs = [
        max_by(name, size("scope")).alias(name) for name in ("centre", "precision")
    ]
    estimates = (
        skew_join(groups.withColumn("scope", scopes), fitted, ["scope"], "size")
        .groupBy("group")
        .agg(*finest_level_aggs)
    )
    return groups.join(estimates, "group", "left")
