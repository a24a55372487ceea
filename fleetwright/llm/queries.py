"""Queries that run each corpus operator with its production parameters on the full tables in a data directory."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    expr,
    format_string,
    get,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from fleetwright.llm.conversation_repair import repair_conversations, summarize_repairs
from fleetwright.llm.decontamination import find_contamination
from fleetwright.llm.frames import no_broadcast, stage, text_of
from fleetwright.llm.jaccard import near_duplicate_components
from fleetwright.llm.language_id import identify_language, train_language_model
from fleetwright.llm.line_dedup import deduplicate_lines
from fleetwright.llm.packing import tokenize_and_split, pack_pieces
from fleetwright.llm.periodic_runs import collapse_periodic_runs
from fleetwright.llm.quality import score_quality, train_quality_model
from fleetwright.llm.quality_rules import (
    STATISTICS,
    apply_quality_rules,
    text_statistics,
)
from fleetwright.llm.substring_dedup import remove_repeated_passages
from fleetwright.llm.token_counts import count_tokens
from fleetwright.llm.tokenizer_files import tokenizer_path
from fleetwright.llm.top_k import quantize, top_inner_products
from fleetwright.llm.url_filter import (
    UrlRule,
    count_words,
    classify_urls,
    extract_visible_text,
)
from fleetwright.llm.words import WHITESPACE_PATTERN

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, benchmark, labels, pages, embeddings or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row is in the 25% holdout split, which is excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the short-context ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within an edit distance of two."""
    deduplicated = deduplicate_lines(
        read_table(spark, data_dir, "documents"), max_edits=2
    )
    return deduplicated.select("doc_id", "n_lines", "n_exact", "n_near", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(docs, model, 0.7).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.9 on three-word shingles."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and return word counts and a text digest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _normalized_text_digest().alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed. Hostnames are segmented using word counts from the pages' text."""
    pages = read_table(spark, data_dir, "pages")
    word_counts = count_words(
        pages.select(extract_visible_text(col("html")).alias("text"))
    )
    return classify_urls(pages, URL_RULES, word_counts).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_language(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding, ranked by inner product after quantization."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"))
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the outlier check for its language and source."""
    doc_stats = text_statistics(read_table(spark, data_dir, "documents"))
    verdicts = apply_quality_rules(
        stage(doc_stats.select("doc_id", "lang", "source", *STATISTICS))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, its run with the most repetitions, and digests of its runs and collapsed text."""

    def max_by_repetitions(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed = collapse_periodic_runs(
        docs.select("doc_id", "text"), min_words=24, min_turns=3
    )
    return collapsed.withColumn(
        "top", aggregate("runs", get("runs", 0), max_by_repetitions)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        _normalized_text_digest().alias("collapsed_sha256"),
    )


def conversation_report(turns: DataFrame, expected_ids: DataFrame) -> DataFrame:
    """Report errors and repairs for every ``conv_id`` in ``expected_ids``. Conversations with no turns need no repair."""
    summary = summarize_repairs(repair_conversations(turns)).withColumnRenamed(
        "conv_id", "found_id"
    )
    report = (
        expected_ids.select("conv_id")
        .distinct()
        .join(no_broadcast(summary), expr("conv_id <=> found_id"), "left")
    )
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return report.drop("found_id").fillna(
        dict.fromkeys(summary.columns[1:], 0) | defaults
    )


def _normalized_text_digest() -> Column:
    return sha2(trim(regexp_replace(text_of("text"), WHITESPACE_PATTERN, " ")), 256)
