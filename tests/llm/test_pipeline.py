import random

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from fleetwright.llm.frames import stage
from fleetwright.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words


def write_tables(spark, data_dir, doc_rows, label_rows, benchmark_rows):
    docs = spark.createDataFrame(doc_rows, "doc_id long, text string")
    extra_cols = {
        "n_chars": length("text").cast("long"),
        "score": lit("mine"),
        "row": lit(1),
        "spans": lit(None),
    }
    docs.withColumns(extra_cols).withColumn(
        "spans", col("spans").cast("int")
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(label_rows, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with documents for each stage to remove, and return its directory."""
    rng = random.Random(13)

    def make_line(n_words=60):
        return " ".join(random_words(rng, n_words))

    benchmark_text = make_line(12)
    original_text = make_line(300)
    shared_lines = [make_line() for _ in range(10)]
    high_quality = [(n, f"{make_line()}\n{make_line()}") for n in range(100)]
    low_quality = [
        (n, make_line().upper().replace(" ", "!! ")) for n in range(100, 201)
    ]
    injected_rows = [
        (201, high_quality[0][1]),
        (202, f"{make_line()}\n{high_quality[1][1]}"),
        (203, original_text),
        (204, f"{make_line(3)} {original_text}"),
    ]
    injected_rows += [
        (205, f"{make_line()} {benchmark_text}"),
        high_quality[2],
        (None, make_line()),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    injected_rows += [
        (206, "\n".join(shared_lines)),
        (207, f"{make_line(2)} " + "\n".join(shared_lines) + f" {make_line(2)}"),
    ]
    injected_rows += [(208, make_line(30_000))]
    labels = [(n, int(n < 100)) for n in range(200)]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("planted"),
        high_quality + low_quality + injected_rows,
        labels,
        [(1, benchmark_text)],
    )


def test_each_stage_removes_expected_documents_and_preserves_schema(
    spark, planted_dir, monkeypatch
):
    stage_inputs = []

    def record_inputs(stage_fn):
        return lambda session, docs, data_dir: stage_inputs.append(docs) or stage_fn(
            session, docs, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, planted_dir)

    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    ids = [
        {row.doc_id for row in docs.filter("doc_id is null or doc_id < 300").collect()}
        for docs in stage_inputs
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(range(100, 201)),
        {201},
        {204, 207},
        {205},
    ]
    docs = stage_inputs[-1]
    assert (
        docs.filter(
            "n_chars != length(text) or score != 'mine' or doc_id = 202 and text like '%\n%'"
        ).count()
        == 0
    )
    assert docs.filter("doc_id = 2").count() == 1
    assert pieces.filter("piece = 0").count() == docs.count()
    assert pieces.filter("doc_id = 208").count() > 30_000 // 4096
    assert (
        pieces.filter(
            "octet_length(ids) != 4 * length or offset + length > 4096"
        ).count()
        == 0
    )


def test_null_empty_and_blank_texts_pass_downstream_stages_and_pack_as_one_token(
    spark, planted_dir
):
    docs = read_table(spark, planted_dir, "documents").filter(
        "doc_id between 300 and 302"
    )
    for _, stage_fn in corpus_pipeline.STAGES[1:]:
        assert sorted(docs.select("doc_id", "text").collect()) == list(
            enumerate(EDGE_CASE_TEXTS[:3], 300)
        )
        docs = stage(stage_fn(spark, docs, planted_dir))
    assert sorted(docs.select("doc_id", "length").collect()) == [
        (300, 1),
        (301, 1),
        (302, 1),
    ]


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )
