"""Load tokenizer files and split texts into chunks that can be tokenized independently.

Words repeat heavily within a corpus, so the token operators process each distinct chunk only once.
"""

import os
import string
from collections.abc import Callable, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from fleetwright.llm.words import Words, utf8_bytes

MAX_FILE_BYTES = 64 << 20

_WHITESPACE_BYTES = b"\t\n\v\f\r "
# UTF-8 lead bytes of all characters treated as whitespace by at least one regex dialect.
_WHITESPACE_LEAD_BYTES = _WHITESPACE_BYTES + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_TRAILING_PUNCTUATION = b"!#$%&)*,.:;?"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON after checking it is small enough to broadcast. Executors do not need the file."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_text(encoding="utf-8")


class Chunker:
    """Split text before the last whitespace character preceding a word, and between a letter and trailing punctuation.

    Tokens from a word-splitting tokenizer never cross these boundaries. Text is never split inside a special
    token or in the whitespace preceding one.
    """

    def __init__(self, special_tokens: Sequence[str]):
        split_before = np.zeros((256, 256), bool)
        split_between = np.zeros((256, 256), bool)
        split_before[list(_WHITESPACE_BYTES)] = True
        split_before[:, list(_WHITESPACE_LEAD_BYTES)] = False
        split_between[
            np.ix_(list(string.ascii_letters.encode()), list(_TRAILING_PUNCTUATION))
        ] = True
        for token_bytes in map(str.encode, special_tokens):
            split_before[:, token_bytes[0]] = split_before[list(token_bytes)] = False
            split_between[:, list(token_bytes)] = False
        self._cuts = (split_before + 2 * split_between).astype(np.uint8).ravel()

    def split(self, texts: pa.Array) -> Words:
        """Split ``texts`` into chunks that reproduce the original texts when concatenated."""
        data, offsets = utf8_bytes(texts)
        split_types = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(split_types)] = split_types == 1
        # Ignore the lookahead at each text's last byte, since the following byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[1 : len(split_types) + 1] |= split_types == 2
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = chunks.dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )


class ChunkCache:
    """Cache ``compute`` results for short chunks. Eviction keeps the older half, which holds the frequent chunks."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        max_entries: int = 600_000,
        max_length: int = 32,
    ):
        self._compute = compute
        self._max_entries = max_entries
        self._max_length = max_length
        self._known: dict = {}

    def values(self, chunks: list[str]) -> list:
        """Return a value for each of the given distinct chunks, computing any cache misses."""
        if len(self._known) > self._max_entries:
            self._known = dict(islice(self._known.items(), self._max_entries // 2))
        values = list(map(self._known.get, chunks))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        for index, value in zip(
            miss_indices, self._compute([chunks[index] for index in miss_indices])
        ):
            values[index] = value
            if len(chunks[index]) <= self._max_length:
                self._known[chunks[index]] = value
        return values
