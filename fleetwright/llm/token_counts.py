"""Count byte-pair encoding (BPE) tokens without materializing token ids."""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, struct
from tokenizers.pre_tokenizers import ByteLevel

from fleetwright.llm.frames import extend, make_text_udf, text_of
from fleetwright.llm.tokenizer_files import ChunkCache, Chunker, read_tokenizer
from fleetwright.llm.words import run_sums


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, overwriting columns with those names.

    ``tokenizer_file`` must be the JSON file of a plain byte-level BPE tokenizer; other types are rejected.
    No BOS or EOS token is added, a special token within a text counts as one token, and texts are never truncated.
    Null and empty texts have zero bytes and zero tokens. Rows are processed independently, so duplicates are
    kept and no shuffle is needed. Empty input produces empty output.
    """
    definition = read_tokenizer(tokenizer_file)
    _require_plain_byte_bpe(json.loads(definition))
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    count_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _get_token_counter(definition_bc.value).count(texts),
        "long",
    )
    text = text_of(text_col)
    return extend(
        docs,
        struct(
            octet_length(text).cast("long").alias("n_bytes"),
            count_udf(text).alias("n_tokens"),
        ),
    )


def count_bpe_tokens(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the tokens in ``word`` after applying BPE merges, lowest rank first and leftmost first on ties.

    Symbols are stored in a linked list, with candidate merges in a heap. Stale entries, whose pair has changed
    since they were pushed, are skipped. Runs in O(n log n) for a word of n symbols.
    """
    symbols: list[str | None] = [*word, None]
    next_index = list(range(1, len(word) + 2))
    prev_index = list(range(-1, len(word)))
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left], symbols[right] = symbols[left] + symbols[right], None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        n_merges += 1
        for first, second in ((prev_index[left], left), (left, next_index[left])):
            if (rank := ranks.get((symbols[first], symbols[second]))) is not None:
                heappush(heap, (rank, first))
    return len(word) - n_merges


class _TokenCounter:
    def __init__(self, definition: dict):
        merges = definition["model"]["merges"]
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(merges)
        }
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._chunker = Chunker(special_tokens)
        self._cache = ChunkCache(
            lambda chunks: [self._count_chunk(chunk) for chunk in chunks]
        )

    def count(self, texts: pa.Array) -> pa.Array:
        chunks = self._chunker.split(texts)
        counts = np.array(
            self._cache.values(
                chunks.vocabulary.to_numpy(zero_copy_only=False).tolist()
            ),
            np.int64,
        )
        return pa.array(run_sums(counts[chunks.ids], chunks.offsets))

    def _count_chunk(self, chunk: str) -> int:
        parts = self._specials.split(chunk)
        words = (
            word for part in parts for word, _ in self._splitter.pre_tokenize_str(part)
        )
        return (
            len(parts) - 1 + sum(count_bpe_tokens(word, self._ranks) for word in words)
        )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> _TokenCounter:
    return _TokenCounter(json.loads(definition))


def _require_plain_byte_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_supported:
        raise ValueError(
            "token counts need a byte-level BPE tokenizer without normalizer, prefixes or word ends"
        )
