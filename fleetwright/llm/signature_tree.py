"""Cluster a bounded number of sets by Jaccard similarity, using a self-join on a signature tree."""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_BITS_PER_TOKEN = 8
_WORDS_PER_BATCH = 1 << 18


class _Level(NamedTuple):
    """One level of the tree. The children of node i start at index ``i * _FAN_OUT`` in the level below.

    ``hidden`` is the maximum number of tokens that any set under the node lost to bit collisions in its signature.
    """

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.hidden), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return _Level(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


def compute_signature(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return the bitmap signature of a set of 64-bit hashes. ``width`` must be a power of two and at least 64."""
    bits = np.zeros(width, bool)
    bits[(tokens >> 16) % width] = True
    return np.packbits(bits).view(np.uint64)


def signature_width(n_tokens: int, bits_per_token: int) -> int:
    """Return the smallest power-of-two width, at least 64, that exceeds ``n_tokens * bits_per_token``."""
    return max(1 << (n_tokens * bits_per_token).bit_length(), 64)


def cluster_similar_sets(
    sets: Sequence[np.ndarray], labels: Sequence[int], threshold: Fraction
) -> np.ndarray:
    """Return the smallest label in each set's connected component.

    Two sets are connected if they share a label or their Jaccard similarity is at least ``threshold``.
    Sets must be sorted, non-empty arrays of distinct 64-bit hashes. Sets that are already connected are not
    compared, so a cluster of near-duplicates costs about one comparison per set.
    """

    def are_similar(left: int, right: int) -> bool:
        overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
        return _meets_threshold(overlap, sizes[left] + sizes[right], threshold)

    sizes = [len(tokens) for tokens in sets]
    width = signature_width(max(sizes), _BITS_PER_TOKEN)
    return _link(
        [compute_signature(tokens, width) for tokens in sets],
        sizes,
        labels,
        threshold,
        are_similar,
    )


def cluster_signatures(
    bitmaps: Sequence[np.ndarray],
    sizes: Sequence[int],
    labels: Sequence[int],
    threshold: Fraction,
) -> np.ndarray:
    """Approximate ``cluster_similar_sets`` from signatures alone, linking all candidate pairs without verification."""
    min_length = min(map(len, bitmaps))
    folded = [
        np.bitwise_or.reduce(bitmap.reshape(-1, min_length)) for bitmap in bitmaps
    ]
    return _link(folded, sizes, labels, threshold, lambda left, right: True)


def _meets_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _link(
    bitmaps: Sequence[np.ndarray],
    sizes: Sequence[int],
    labels: Sequence[int],
    threshold: Fraction,
    verify_pair: Callable[[int, int], bool],
) -> np.ndarray:
    """Build the tree over the sets sorted by size, and merge the labels of verified candidate pairs."""
    order = np.argsort(sizes, kind="stable")
    bitmaps, sizes, labels = (
        np.array(values)[order] for values in (bitmaps, sizes, labels)
    )
    levels = [_Level(bitmaps, sizes, sizes, sizes - _count_bits(bitmaps))]
    while len(levels[-1].hidden) > 1:
        levels.append(levels[-1].parents())
    for left, right in _candidates(levels, labels, threshold):
        if labels[left] != labels[right] and verify_pair(order[left], order[right]):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels[labels == max_label] = min_label
    return labels[np.argsort(order)]


def _candidates(
    levels: list[_Level], labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield the pairs of sets that are not pruned at any tree level. The caller may update ``labels`` between pairs."""
    batch_size = max(_WORDS_PER_BATCH // (levels[0].bitmaps.shape[1] * _FAN_OUT**2), 1)
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    stack = (
        [(len(levels) - 2, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        if len(levels) > 1
        else []
    )
    while stack:
        height, left, right = stack.pop()
        level = levels[height]
        left = (left[:, None] * _FAN_OUT + left_child).ravel()
        right = (right[:, None] * _FAN_OUT + right_child).ravel()
        is_valid = (left <= right) & (right < len(level.hidden))
        left, right = left[is_valid], right[is_valid]

        starts = np.arange(0, len(labels), _FAN_OUT**height)
        min_labels = np.minimum.reduceat(labels, starts)
        max_labels = np.maximum.reduceat(labels, starts)
        labels_differ = np.minimum(min_labels[left], min_labels[right]) != np.maximum(
            max_labels[left], max_labels[right]
        )
        left = left[labels_differ]
        right = right[labels_differ]

        is_candidate = _may_be_similar(level, left, right, threshold)
        left = left[is_candidate]
        right = right[is_candidate]
        if height:
            for offset in range(0, len(left), batch_size):
                stack.append(
                    (
                        height - 1,
                        left[offset : offset + batch_size],
                        right[offset : offset + batch_size],
                    )
                )
        else:
            yield from zip(left.tolist(), right.tolist())


def _may_be_similar(
    level: _Level, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether each node pair's Jaccard upper bound (maximum overlap, minimum set sizes) meets ``threshold``."""
    shared_bits = _count_bits(level.bitmaps[left] & level.bitmaps[right])
    max_overlap = shared_bits + np.minimum(level.hidden[left], level.hidden[right])
    max_overlap = np.minimum(
        max_overlap, np.minimum(level.max_size[left], level.max_size[right])
    )
    return _meets_threshold(
        max_overlap, level.min_size[left] + level.min_size[right], threshold
    )


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
