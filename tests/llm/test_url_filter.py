import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from fleetwright.llm.queries import URL_RULES, read_table, url_verdicts
from fleetwright.llm.url_filter import (
    UrlRule,
    count_words,
    classify_urls,
    extract_visible_text,
    viterbi_split,
)
from tests.llm.corpus import sort_rows

PAGES_SCHEMA = "page_id long, url string"
WORD_COUNTS_SCHEMA = "word string, count long"


def test_viterbi_split_returns_maximum_likelihood_segmentation():
    rng = random.Random(10)
    counts = {
        "".join(rng.choices("ab", k=rng.randint(1, 4))): rng.randint(1, 500)
        for _ in range(12)
    }

    def compute_likelihood(words):
        return math.prod(counts.get(word, 10.0 ** -len(word)) / 5000 for word in words)

    for _ in range(60):
        text = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        splits = (
            "".join(map(str.__add__, text, separators)).split()
            for separators in product(["", " "], repeat=len(text))
        )
        actual = viterbi_split(text, counts, 5000)
        assert "".join(actual) == text
        assert compute_likelihood(actual) == pytest.approx(
            max(map(compute_likelihood, splits)), rel=1e-9, abs=0
        )


def test_word_counts_exclude_html_markup(spark):
    html = '<p class="x">Été, the<br>THE&nbsp;end</p><script>var t="</p>";</script><!-- note --><style>p{}'
    pages_df = spark.createDataFrame([(html,), (None,)], "html string")
    word_counts_df = count_words(
        pages_df.select(extract_visible_text(col("html")).alias("text"))
    )
    assert dict(word_counts_df.collect()) == {"été": 1, "the": 2, "end": 1}


def test_parses_urls_and_applies_longest_matching_rule(spark):
    # Synthetic URLs.
    cases = [
        (
            "https://A.Example.NET/en/1?x=/de/#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/en/", "example.net", "/en/", "example.net/en/", "allow"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("x://net/a://b\nc", "net", "/a://b\nc", "net/", "block"),
        (
            "http://b.example.com/de/x",
            "b.example.com",
            "/de/x",
            "example.com/de/",
            "block",
        ),
        ("http://É.org/fr/#x", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://example.net?a=/en/", "example.net", "", None),
        ("http://example.net:80/", "example.net:80", "/", None),
        ("http://planet/", "planet", "/", None),
        (
            f"http://{'long' * 3000}/{'path/' * 20_000}",
            "long" * 3000,
            "/" + "path/" * 20_000,
            None,
        ),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    rows = [
        *((n, case[0]) for n, case in enumerate(cases)),
        (0, cases[0][0]),
        (None, cases[0][0]),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"host": lit(1), "token": lit("mine")}
    )
    classified_rows = classify_urls(
        pages_df, URL_RULES, spark.createDataFrame([], WORD_COUNTS_SCHEMA)
    ).collect()
    assert len(classified_rows) == len(rows)
    for row in classified_rows:
        expected = cases[row.page_id or 0]
        assert (row.url, row.host, row.path, row.rule, row.verdict)[
            : len(expected)
        ] == expected
        assert (
            row.verdict in ("allow", "block")
            and 0 <= row.block_score <= 1
            and row.token == "mine"
        )


def test_naive_bayes_classifies_unseen_hosts_by_tokens(spark):
    # Synthetic URLs.
    urls = [
        "x://cheapcasino.bad/win",
        "x://casinobonus.bad/",
        "x://citylibrary.good/books",
        "x://citynews.good/",
    ]
    urls += ["x://bestcasinoonline.test/win", "x://newslibrary.test/", "x://zzz.test/"]
    words = "cheap casino bonus city library news best online bad good test".split()
    rules = [UrlRule("block", "bad"), UrlRule("allow", "good"), UrlRule("allow", "bad")]
    word_counts_df = spark.createDataFrame(
        [(word, 10) for word in words], WORD_COUNTS_SCHEMA
    )
    classified_rows = sorted(
        classify_urls(
            spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA),
            rules,
            word_counts_df,
        ).collect()
    )
    assert [row.verdict for row in classified_rows] == [
        "block",
        "block",
        "allow",
        "allow",
        "block",
        "allow",
        "allow",
    ]
    # Both classes have eight tokens. Likelihood ratios are 3 for casino, 2 for /win, and 1/2 each for news and library.
    assert [row.block_score for row in classified_rows[4:]] == pytest.approx(
        [6 / 7, 1 / 5, 1 / 2], abs=1e-5
    )


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    empty_counts_df = spark.createDataFrame([], WORD_COUNTS_SCHEMA)
    assert (
        classify_urls(
            spark.createDataFrame([], PAGES_SCHEMA), URL_RULES, empty_counts_df
        ).count()
        == 0
    )
    classified_df = classify_urls(
        spark.createDataFrame([(1, "x://a/b")], PAGES_SCHEMA), [], empty_counts_df
    )
    assert sort_rows(classified_df.collect()) == [
        (1, "x://a/b", "a", "/b", None, "allow", 0.5)
    ]
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(classified_df, [UrlRule("maybe", "a")], empty_counts_df)


def test_url_verdicts_match_python_reference_implementation(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pages = (
        read_table(spark, data_dir, "pages")
        .select("page_id", "url", extract_visible_text(col("html")))
        .collect()
    )
    word_pattern = re.compile(r"[^\W\d_]+")
    unigrams = Counter(
        word
        for *_, text in pages
        for word in word_pattern.findall((text or "").lower())
    )

    def parse_url(url):
        host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        return host.lower(), slash + path

    def find_longest_rule(host, path):
        matches = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return max(matches, key=lambda rule: len(rule.host + rule.path), default=None)

    def tokenize(host, path):
        host_tokens = [
            word
            for part in word_pattern.findall(host)
            for word in viterbi_split(part, unigrams, unigrams.total())
        ]
        return host_tokens + [f"/{part}" for part in word_pattern.findall(path.lower())]

    token_counts = {"block": Counter(), "allow": Counter()}
    url_counts = Counter()
    for url in {parse_url(url) for _, url, _ in pages}:
        if rule := find_longest_rule(*url):
            token_counts[rule.verdict].update(tokenize(*url))
            url_counts[rule.verdict] += 1
    vocabulary = set(token_counts["block"] + token_counts["allow"])

    def compute_class_score(url, verdict):
        counts = token_counts[verdict]
        token_probs = [
            (counts[token] + 1) / (counts.total() + len(vocabulary))
            for token in tokenize(*url)
            if token in vocabulary
        ]
        return (url_counts[verdict] + 1) * math.prod(token_probs)

    actual = {row.page_id: row for row in url_verdicts(spark, data_dir).collect()}
    for page_id, url in ((page_id, parse_url(url)) for page_id, url, _ in pages):
        rule, score = find_longest_rule(*url), 1 / (
            1 + compute_class_score(url, "allow") / compute_class_score(url, "block")
        )
        verdict = rule.verdict if rule else "block" if score > 0.5 else "allow"
        assert actual[page_id][1:] == (
            *url,
            rule and rule.host + rule.path,
            verdict,
            pytest.approx(score, abs=1e-5),
        )
