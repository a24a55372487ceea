"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Edge cases: null, blank and very short text, unusual whitespace, non-Latin scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "!!! ... ???",
    "Tab\tand\x0bvertical\x0cfeed\r\nand no-break\u00a0space\u2028here\x1f \x85 too  \n\n",
    "Ünïcödé ÉCOLE İstanbul straße e\u0301 ΟΔΟΣ 日本語 😀😀 ٣٤",
    "a  <|endoftext|>  b<|endoftext|><|endoftext|>\n<|startoftext|>.",
    "nul\x00byte it's I'LL 12,345.6%",
]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with at most ``n_partitions`` partitions."""
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(n_partitions)


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate ``n_words`` random words of 2 to 7 characters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def with_words_changed(
    rng: random.Random, words: list[str], max_edits: int
) -> list[str]:
    """Return a near duplicate of ``words`` with up to ``max_edits`` random word edits."""
    edited_words = list(words)
    for _ in range(max_edits):
        index = rng.randrange(max(len(edited_words), 1))
        edited_words[index : index + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return edited_words


def with_typos(
    rng: random.Random, text: str, max_edits: int, alphabet: str = "abé😀"
) -> str:
    """Apply up to ``max_edits`` random character insertions, deletions and substitutions to ``text``."""
    for _ in range(max_edits):
        index = rng.randint(0, len(text))
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randint(0, 1) :]
        )
    return text


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def generate_fuzz_texts(rng: random.Random, count: int) -> list[str]:
    """Generate short random strings from fragments that trigger tokenizer edge cases."""
    fragments = [
        *" \t\n\r   .,!?:'<|>aZé1",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\u0301",
        "\u0338",
        "“",
        "😀",
    ]
    fragments += ["the", "'s", "'ll", "Σ", "<|endoftext|>", "<|startoftext|>"]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(count)]
