import hashlib
import random
import re

from pyspark.sql.functions import create_map, lit

from fleetwright.llm import decontamination, frames
from fleetwright.llm.decontamination import find_contamination
from fleetwright.llm.queries import benchmark_contamination, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, random_words

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(docs, items, ngram_size=10):
    def tokenize(text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))

    items_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            items_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(matched_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        ), bool(matched_positions)


def collect_contamination_results(df):
    return sort_rows(
        df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated").collect()
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "Été 😀 intro: WHAT is,  the\ncapital? Then forty-two... and the capitals"
    items = spark.createDataFrame(
        [(7, "what is the capital", "Forty two")], "item_id int, q string, a string"
    )
    row = find_contamination(
        documents(spark, [(1, text)]), items, window=3, item_text_cols=("q", "a")
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is,  the\ncapital",
        "forty-two",
    ]
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
        13,
        6,
        ["7"],
        True,
    )


def test_edge_cases_match_brute_force_with_single_and_multiple_shards(spark):
    rng = random.Random(1)
    items = [
        (n, " ".join(rng.choices(["a", "B", "ab", "é"], k=rng.randint(3, 9))))
        for n in range(14)
    ]
    items += [
        (None, "école"),
        (20, None),
        (21, "..."),
        (22, "X"),
        (22, "X"),
        (3, "nul byte"),
        (100, items[0][1]),
    ]
    docs = [
        (n, " ".join(rng.choices(["A,", "b", "ab", "é", "É"], k=40))) for n in range(40)
    ]
    docs += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "x école"),
        docs[0],
        (200, " ".join(random_words(rng, 300_000) + ["x"])),
    ]
    expected = sort_rows(brute_force(docs, items, 5))
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    for max_bytes in (1 << 20, 200):
        actual = find_contamination(
            documents(spark, docs), benchmark, 5, max_automaton_bytes=max_bytes
        )
        assert collect_contamination_results(actual) == expected


def test_additional_shards_stage_matches_without_copying_corpus(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda df: staged_dfs.append(frames.stage(df)) or staged_dfs[-1],
    )
    items = [(n, f"question number {n}") for n in range(9)]
    rows = [(n, f"clean text {n}") for n in range(100)] + [
        (100, " and ".join(text for _, text in items))
    ]
    docs = documents(spark, rows).withColumns(
        {"digest": lit(1), "a.b": create_map(lit(1), lit(2))}
    )
    actual = find_contamination(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), max_automaton_bytes=60
    )
    assert collect_contamination_results(actual) == sort_rows(brute_force(rows, items))
    assert len(staged_dfs) == 3 and all(
        matches.count() <= 1 and "text" not in matches.columns
        for matches in staged_dfs[1:]
    )


def test_handles_empty_tables_and_column_name_collisions(spark):
    extra_cols = {"N_HIT": lit("old"), "a.b": lit(5), "spans": lit(0)}
    docs = documents(spark, [(1, "some words")]).withColumns(extra_cols)
    actual = find_contamination(docs, spark.createDataFrame([], ITEMS_SCHEMA))
    assert collect_contamination_results(actual) == [(1, 2, 0, [], False)]
    assert actual.first()["a.b"] == 5
    assert (
        find_contamination(
            docs.limit(0), spark.createDataFrame([(1, "some")], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    benchmark = read_table(spark, data_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force(
            docs, benchmark
        )
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(benchmark_contamination(spark, data_dir).collect()) == sort_rows(
        expected
    )
