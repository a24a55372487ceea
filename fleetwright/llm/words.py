"""Vectorized tokenization, shingling and character n-gram hashing for batches of text, using NumPy arrays."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are delimited by ASCII whitespace: spaces, tabs and line breaks.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens for a batch of texts: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        words = token_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(pa.array(non_empty)).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, in order."""
        return hash_strings(self.vocabulary)[self.ids]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets in a flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_indices_and_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and the position within that run for each element of a flattened array."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return run_indices, np.arange(len(run_indices)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of 64-bit integers. An empty run sums to zero."""
    return np.diff(
        np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[offsets]
    )


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open ranges and merge those that are adjacent or overlapping."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of the texts and each text's length in code points."""
    joined = utf8_bytes(texts)[0].tobytes().decode()
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(texts).to_numpy(),
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    data, offsets = utf8_bytes(strings)
    _, positions = run_indices_and_positions(np.diff(offsets))
    return mix(run_sums(mix((positions << 8 | data).view(np.uint64)), offsets))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position. Trailing windows are zero-padded."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    window_hashes = np.zeros(len(hashes), np.uint64)
    for offset in range(width):
        window_hashes += padded[offset : offset + len(hashes)]
        window_hashes *= _MIX_1
        window_hashes ^= window_hashes >> 29
    return window_hashes


def hash_complete_windows(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (run indices, positions, hashes) for all windows of ``width`` values that fit within a single run."""
    run_indices, positions = run_indices_and_positions(
        np.maximum(counts - width + 1, 0)
    )
    return (
        run_indices,
        positions,
        hash_windows(hashes, width)[counts_to_offsets(counts)[run_indices] + positions],
    )


class CharacterNgrams:
    """Character n-grams of words, with each word padded by a space on both sides."""

    def __init__(self, words: pa.Array):
        space = pa.scalar(" ", words.type)
        separator = pa.scalar("", words.type)
        characters, self._lengths = code_points(
            pc.binary_join_element_wise(space, words, space, separator)
        )
        self._hashes = mix(characters.astype(np.uint64))

    def of_length(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each n-gram."""
        word_indices, _, hashes = hash_complete_windows(self._hashes, self._lengths, n)
        return word_indices, hashes
