"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, regardless of their names. Every
stage processes text of any length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    crc32,
    length,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetwright.llm.decontamination import find_contamination
from fleetwright.llm.frames import no_broadcast, stage
from fleetwright.llm.jaccard import drop_near_duplicates
from fleetwright.llm.line_dedup import deduplicate_lines
from fleetwright.llm.packing import tokenize_and_split, pack_pieces
from fleetwright.llm.quality import score_quality, train_quality_model
from fleetwright.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    is_held_out,
    read_table,
)
from fleetwright.llm.tokenizer_files import tokenizer_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7. Null and empty texts are also scored.

    The classifier is trained on the labelled documents in ``sf_dir``, excluding the holdout set. Without
    training examples, all documents are kept. Long texts are scored without truncation, and duplicate rows
    are either all kept or all dropped.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = train_quality_model(read_table(spark, sf_dir, "documents"), labels)
    scored = score_quality(
        _wrap_rows(docs), model, threshold=0.7 if model.examples else 0.0
    )
    return scored.filter("predicted = 1").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents that become blank as a result.

    ``n_chars`` is recomputed when the text changes. Documents with no dropped lines, such as those with a null
    id or null or empty text, are unchanged. Duplicate rows count as one document and all get the same result.
    Long texts and lines are compared without truncation.
    """
    deduplicated = deduplicate_lines(_wrap_rows(docs), max_edits=2)
    is_changed = size("dropped_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_changed, length("text")).otherwise(col("row.n_chars"))
        )
    return (
        deduplicated.filter(~is_changed | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group (Jaccard threshold 0.8 on five-word shingles).

    Line deduplication reduces a near-duplicate to its unique lines, so it no longer resembles the document it
    duplicates. Documents with dropped lines are therefore also matched on their original text.
    Documents with a null id or no words are never grouped and are kept. Long texts are not truncated.
    """
    original_texts = stage(
        _get_texts_before_line_dedup(docs, read_table(spark, sf_dir, "documents"))
    )
    return drop_near_duplicates(
        docs, other_texts=original_texts, shingle_words=5, threshold=0.8
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item anywhere in their full text.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    flagged = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark"), window=10
    )
    return flagged.filter(~col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a training sequence.

    Null or empty text yields only the end-of-document token, and long text is split into as many pieces as
    needed. Duplicate rows are packed once per occurrence.
    """
    pieces = tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all input columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _get_texts_before_line_dedup(
    docs: DataFrame, original_docs: DataFrame
) -> DataFrame:
    """Return the original text of non-blank documents that consist of some, but not all, of their original lines."""
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    remaining_lines = (
        docs.filter(col("text").rlike(r"\S"))
        .select("doc_id", line_hashes.alias("left"))
        .distinct()
    )
    has_dropped_lines = (size("left") < size("lines")) & (
        size(array_except("left", "lines")) == 0
    )
    original_lines = original_docs.select("doc_id", "text", line_hashes.alias("lines"))
    return (
        original_lines.join(no_broadcast(remaining_lines), "doc_id")
        .filter(has_dropped_lines)
        .select("doc_id", "text")
    )
