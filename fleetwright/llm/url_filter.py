"""Allow or block URLs using rules, falling back to naive Bayes over host and path tokens.

Hostnames often concatenate words ("cheapcasinobonus"), so they are first segmented with a unigram model. Word
counts, token counts and scores all stay in DataFrames: the vocabulary is never collected, broadcast or truncated.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    inline_outer,
    left,
    length,
    lit,
    log,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    substring,
    tanh,
    unhex,
    when,
)

from fleetwright.llm.frames import (
    Batches,
    ascii_lower,
    extend_from,
    no_broadcast,
    map_batches,
    iter_rows,
    stage,
    text_of,
)

MAX_WORD_LENGTH = 24

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_LETTERS_PATTERN = r"\p{L}+"
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
# Sum log odds as fixed-point integers (millionths) so the result does not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


class UrlRule(NamedTuple):
    """A rule applying ``verdict`` (allow or block) to ``host`` and its subdomains, for paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_visible_text(html: Column) -> Column:
    """Strip tags, scripts, styles, comments and entities from HTML. Approximate, but sufficient for word counts."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def count_words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Build a unigram model (``word``, ``count``) from the lowercased letter sequences in ``texts``."""
    words = regexp_extract_all(lower(text_of(text_col)), lit(_LETTERS_PATTERN), 0)
    return texts.select(explode(words).alias("word")).groupBy("word").count()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    word_counts: DataFrame,
    url_col: str = "url",
) -> DataFrame:
    """Classify each row's URL as allow or block, training on the distinct URLs labelled by the rules.

    All rows are returned, including duplicates, with these columns added or overwritten:

    - ``host`` (after the first ``://``, with ASCII letters lowercased) and ``path``. Both are empty if the URL
      is null or has no ``://``;
    - ``rule``: host and path of the longest matching rule, or null. Ties go to the first rule listed;
    - ``block_score``: the predicted probability of block. Out-of-vocabulary tokens are ignored, and
      the score is 0.5 if there is no training data;
    - ``verdict``: the matching rule's verdict. Without one, block if the score exceeds 0.5, otherwise allow.

    Hosts and paths are never truncated, and empty input produces empty output.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"a rule either allows or blocks, not {sorted(invalid_verdicts)}"
        )
    url = text_of(url_col)
    parts = {
        "host": ascii_lower(regexp_extract(url, _URL_PARTS_PATTERN, 1)),
        "path": regexp_extract(url, _URL_PARTS_PATTERN, 2),
    }
    urls = pages.select(*(part.alias(name) for name, part in parts.items())).distinct()
    url_hash = unhex(md5(concat("host", "path"))).alias("url")
    urls = stage(
        urls.select(
            url_hash, "host", "path", inline_outer(array(_longest_matching_rule(rules)))
        )
    )
    tokens = stage(_tokenize_urls(urls, stage(word_counts)))

    n_blocked, n_allowed = urls.agg(
        *(count_if(col("ruling") == verdict) for verdict in ("block", "allow"))
    ).first()
    url_scores = (
        tokens.join(_token_log_odds(tokens), "token")
        .groupBy("url")
        .agg(F.sum("odds").alias("odds"))
    )
    log_odds = coalesce("odds", lit(0)) / _FIXED_POINT_SCALE + math.log(
        (n_blocked + 1) / (n_allowed + 1)
    )
    verdicts = urls.join(url_scores, "url", "left").select(
        "host",
        "path",
        "rule",
        coalesce("ruling", when(log_odds > 0, "block").otherwise("allow")).alias(
            "verdict"
        ),
        (0.5 + 0.5 * tanh(log_odds / 2)).alias("block_score"),
    )
    return extend_from(pages, stage(verdicts), parts, lambda verdict: verdict)


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into its most likely ``words``.

    Each name is joined only to the counts of its own substrings, so there is no limit on vocabulary size.
    """
    total_count = word_counts.agg(F.sum("count")).first()[0] or 1
    substrings = (
        names.select("name", explode(sequence(lit(1), length("name"))).alias("start"))
        .select(
            md5("name").alias("key"),
            substring("name", col("start"), lit(MAX_WORD_LENGTH)).alias("ahead"),
        )
        .select(
            "key", "ahead", explode(sequence(lit(1), length("ahead"))).alias("length")
        )
        .select("key", left("ahead", "length").alias("word"))
    )
    vocab_matches = substrings.join(no_broadcast(word_counts), "word").groupBy("key")
    vocab_matches = vocab_matches.agg(
        collect_set(struct("word", "count")).alias("known")
    )

    def segment_batches(batches: Batches) -> Batches:
        for batch in batches:
            words = [
                viterbi_split(
                    name,
                    {entry["word"]: entry["count"] for entry in entries or ()},
                    total_count,
                )
                for name, entries in iter_rows([batch])
            ]
            yield pa.record_batch(
                [batch["name"], pa.array(words, pa.list_(pa.string()))],
                names=["name", "words"],
            )

    lattices = names.join(vocab_matches, md5("name") == col("key"), "left").select(
        "name", "known"
    )
    return map_batches(lattices, segment_batches, "name string, words array<string>")


def viterbi_split(name: str, counts: Mapping[str, int], total_count: int) -> list[str]:
    """Segment ``name`` to maximize the product of word probabilities. Ties go to the longer last word.

    An out-of-vocabulary word gets the probability of a word seen once, divided by ten for each of its letters.
    """

    def word_cost(word: str) -> float:
        return math.log(total_count) + (
            -math.log(counts[word]) if word in counts else len(word) * math.log(10)
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(end - MAX_WORD_LENGTH, 0), end)
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end]), start) for start in starts
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a (``rule``, ``ruling``) struct for the longest rule matching a row's host and path, or null."""
    dotted_host = concat(lit("."), col("host"))
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("ruling"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, ruling: string>")
    )


def _tokenize_urls(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return one row per token in each URL. The same word yields different tokens in the host and the path."""

    def explode_letter_sequences(col_name: str) -> DataFrame:
        sequences = regexp_extract_all(lower(col_name), lit(_LETTERS_PATTERN), 0)
        return urls.select("url", "ruling", explode(sequences).alias("name"))

    host_parts = explode_letter_sequences("host")
    segmented = stage(
        segment_names(stage(host_parts.select("name").distinct()), word_counts)
    )
    host_tokens = host_parts.join(segmented, "name").select(
        "url", "ruling", explode("words").alias("token")
    )
    return host_tokens.union(
        explode_letter_sequences("path").select(
            "url", "ruling", concat(lit("/"), "name")
        )
    )


def _token_log_odds(tokens: DataFrame) -> DataFrame:
    """Compute log P(token | block) - log P(token | allow) using multinomial models with add-one smoothing."""
    verdicts = ("block", "allow")
    counts = tokens.filter(col("ruling").isNotNull()).groupBy("token")
    counts = stage(
        counts.agg(
            *(count_if(col("ruling") == verdict).alias(verdict) for verdict in verdicts)
        )
    )
    totals = counts.agg(*(F.sum(col(verdict) + 1) for verdict in verdicts)).first()
    log_p_block, log_p_allow = (
        log((col(verdict) + 1) / (total or 1))
        for verdict, total in zip(verdicts, totals)
    )
    return counts.select(
        "token",
        F.round((log_p_block - log_p_allow) * _FIXED_POINT_SCALE)
        .cast("long")
        .alias("odds"),
    )
