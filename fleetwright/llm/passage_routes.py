"""For each document, find earlier documents that together contain all of its duplicated word windows.

Every window in the corpus is fingerprinted. There is about one window per word, so they are shuffled as packed
arrays of roughly ten bytes per window instead of as rows. Each match produces a route, which links a span of the
later document (the reader) to a span of its source. Routes are also shuffled as packed arrays, and are merged
by reader before being converted to rows.

The bucket count grows with the corpus, but each sender's fan-out is capped so that payloads do not shrink to
single windows. When the bucket count exceeds the cap, payloads reach their bucket over several shuffles (hops).
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from fleetwright.llm.frames import Batches, map_batches, iter_rows, rebatch_by_text_size
from fleetwright.llm.words import Words, mix, hash_complete_windows

_ROUTE_COLUMNS = ["reader", "source", "first", "end", "source_first", "source_end"]
_EMPTY_ROUTES = np.zeros((0, len(_ROUTE_COLUMNS)), np.int64)
# The payload contains routes if ``settled`` is true, and packed windows otherwise.
_PAYLOAD_SCHEMA = "bucket long, settled boolean, payload binary"
_TEXT_BYTES_PER_BUCKET = 4 << 20
# At this fan-out, one hop handles 32 GiB of text and two hops handle 256 TiB.
MAX_FAN_OUT = 8192
_BUCKETS_PER_TASK = 16
_WINDOW_BATCH_SIZE = 1 << 20
_ROUTE_BATCH_SIZE = 1 << 18


class _Windows(NamedTuple):
    """Word windows stored as parallel arrays of fingerprints, document ids and starting word positions."""

    prints: np.ndarray
    docs: np.ndarray
    places: np.ndarray

    def take(self, selection: np.ndarray) -> "_Windows":
        return _Windows(*(values[selection] for values in self))

    def pack(self) -> bytes:
        """Serialize the windows. Ids and positions are delta-encoded and compressed; fingerprints are incompressible."""
        deltas = np.diff(np.stack([self.docs, self.places]), prepend=0)
        byte_planes = deltas.view(np.uint8).reshape(-1, 8).T
        return (
            len(self.prints).to_bytes(8)
            + self.prints.tobytes()
            + zstandard.compress(byte_planes.tobytes(), 1)
        )

    @classmethod
    def unpack(cls, packed: bytes) -> "_Windows":
        count = int.from_bytes(packed[:8])
        byte_planes = np.frombuffer(
            zstandard.decompress(packed[8 + 8 * count :]), np.uint8
        ).reshape(8, -1)
        deltas = np.ascontiguousarray(byte_planes.T).view(np.int64).reshape(2, count)
        return cls(np.frombuffer(packed, np.uint64, count, 8), *deltas.cumsum(axis=1))


class Butterfly(NamedTuple):
    """A butterfly network over buckets whose ids have ``hops`` digits in base ``fan_out``.

    Each hop sets one digit of the bucket id to the key's digit. After the last hop, equal keys are in the same
    bucket regardless of where they started. Every hop spreads the load evenly across all buckets.
    """

    fan_out: int
    hops: int

    @classmethod
    def over(cls, min_buckets: int, max_fan_out: int) -> "Butterfly":
        """Build the network with the fewest hops that has at least ``min_buckets`` buckets."""
        if max_fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        hops = 1
        while max_fan_out**hops < min_buckets:
            hops += 1
        return cls(min(math.ceil(min_buckets ** (1 / hops)), max_fan_out), hops)

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops

    def first_target(self, origin: int, hop: int) -> int:
        """Return the lowest bucket reachable from ``origin`` on this hop. Origins that share it share all targets."""
        stride = self.fan_out**hop
        return origin - origin // stride % self.fan_out * stride

    def deal(
        self, keys: np.ndarray, origin: int, hop: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Partition the ``keys`` in ``origin`` into (target bucket, ascending key indices), omitting empty buckets."""
        stride = self.fan_out**hop
        first_bucket = self.first_target(origin, hop)
        digits = (keys // stride % self.fan_out).astype(
            np.min_scalar_type(self.fan_out)
        )
        order = np.argsort(digits, kind="stable")
        starts = _run_starts(digits[order])
        targets = [
            first_bucket + digit * stride for digit in digits[order[starts]].tolist()
        ]
        return zip(targets, np.split(order, starts[1:]))


def find_routes(
    texts: DataFrame, width: int, block: int, max_fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Given (id, text) rows, return routes linking a ``reader`` to a lower-id ``source`` that it shares windows with.

    The windows span words ``first`` to ``end`` in the reader and ``source_first`` to ``source_end`` in the source.
    Every window that also occurs under a lower id is covered by a route, though not always to the lowest id. On
    each side, a route's windows start in the same block of ``block`` words, regardless of document length.

    Duplicates within a few megabytes of input are resolved map-side and only the first occurrence is shuffled,
    so even a window shared by a third of the corpus causes no skew. This is repeated after every hop, and no
    hop splits a batch of windows or routes into more than ``max_fan_out`` payloads.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    network = Butterfly.over(
        max(
            math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET),
            4 * min(n_partitions, n_cores),
        ),
        max_fan_out,
    )
    n_tasks = math.ceil(network.buckets / _BUCKETS_PER_TASK)

    def partition_by_fingerprint(
        windows: _Windows, origin: int, hop: int
    ) -> pa.RecordBatch:
        assignments = network.deal(windows.prints >> 1, origin, hop)
        return _to_record_batch(
            [
                (bucket, False, windows.take(indices).pack())
                for bucket, indices in assignments
            ]
        )

    def partition_by_reader(
        routes: np.ndarray, origin: int, hop: int
    ) -> pa.RecordBatch:
        assignments = network.deal(mix(routes[:, 0].astype(np.uint64)), origin, hop)
        return _to_record_batch(
            [
                (bucket, True, routes[indices].tobytes())
                for bucket, indices in assignments
            ]
        )

    def resolve_and_partition(parts: list[_Windows], origin: int, hop: int) -> Batches:
        first_occurrences, routes = _resolve_sources(parts, width, block)
        yield partition_by_fingerprint(first_occurrences, origin, hop)
        yield partition_by_reader(routes, origin, hop)

    def scatter_windows(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            words = Words.split(batch["text"])
            ids = batch["id"].to_numpy()
            doc_indices, positions, fingerprints = hash_complete_windows(
                words.hashes(), words.counts, width
            )
            origin = (
                int(fingerprints.sum()) + int(mix(ids.astype(np.uint64)).sum())
            ) % network.buckets
            yield from resolve_and_partition(
                [_Windows(fingerprints, ids[doc_indices], positions)], origin, 0
            )

    def iter_routes(rows: Iterator[tuple]) -> Iterator[np.ndarray]:
        for (_, is_resolved), group in groupby(rows, key=itemgetter(0, 1)):
            payloads = map(itemgetter(2), group)
            yield from (
                _unpack_routes(payloads)
                if is_resolved
                else _resolve_bucket(payloads, width, block)
            )

    def forward_payloads(batches: Batches, completed_hops: int) -> Batches:
        """Forward payloads one hop. Windows traverse every hop, then the last routes they produce do the same.

        Adjacent buckets with the same targets are combined into shared payloads.
        """
        hop = completed_hops % network.hops

        def get_group_key(row: tuple) -> tuple[int, bool]:
            return (
                network.first_target(row[0], hop),
                row[1] or completed_hops == network.hops,
            )

        for (origin, emits_routes), rows in groupby(
            iter_rows(batches), key=get_group_key
        ):
            if emits_routes:
                for parts in _batch_by_size(iter_routes(rows), len, _ROUTE_BATCH_SIZE):
                    yield partition_by_reader(_merge(parts, block), origin, hop)
            else:
                windows = (_Windows.unpack(payload) for _, _, payload in rows)
                for parts in _batch_by_size(
                    windows, lambda part: len(part.prints), _WINDOW_BATCH_SIZE
                ):
                    yield from resolve_and_partition(parts, origin, hop)

    def merge_routes(batches: Batches) -> Batches:
        for _, rows in groupby(iter_rows(batches), key=itemgetter(0)):
            routes = _EMPTY_ROUTES
            for parts in _batch_by_size(iter_routes(rows), len, _ROUTE_BATCH_SIZE):
                routes = _merge([routes, *parts], block)
            yield pa.record_batch(list(routes.T), names=_ROUTE_COLUMNS)

    # Sort within partitions so that a retried task picks the same routes regardless of input row order.
    def shuffle_by_bucket(payload_df: DataFrame) -> DataFrame:
        shuffled = (
            payload_df.repartition(n_tasks, "bucket")
            if n_tasks > n_partitions
            else payload_df.repartition("bucket")
        )
        return shuffled.sortWithinPartitions("bucket", "settled", "payload")

    payload_df = map_batches(
        texts.sortWithinPartitions("id", "text"), scatter_windows, _PAYLOAD_SCHEMA
    )
    for completed_hops in range(1, 2 * network.hops):
        payload_df = map_batches(
            shuffle_by_bucket(payload_df),
            partial(forward_payloads, completed_hops=completed_hops),
            _PAYLOAD_SCHEMA,
        )
    return map_batches(
        shuffle_by_bucket(payload_df),
        merge_routes,
        ", ".join(f"{name} long" for name in _ROUTE_COLUMNS),
    )


def _to_record_batch(rows: list[tuple[int, bool, bytes]]) -> pa.RecordBatch:
    fields = pa.struct(
        {"bucket": pa.int64(), "settled": pa.bool_(), "payload": pa.binary()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, fields))


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    changes = np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
    return np.flatnonzero(np.concatenate([[len(columns[0]) > 0], changes]))


def _resolve_sources(
    parts: list[_Windows], width: int, block_size: int
) -> tuple[_Windows, np.ndarray]:
    """Return each fingerprint's windows in its lowest-id document, and routes from the other documents to that one.

    Only the first and last of those windows in each block are kept, since a later route must span all of them.
    """
    windows = _Windows(*map(np.concatenate, zip(*parts)))
    order = np.argsort(windows.prints)
    starts = _run_starts(windows.prints[order])
    sizes = np.diff(starts, append=len(order))
    duplicates = order[np.repeat(sizes > 1, sizes)]
    duplicates = duplicates[np.lexsort(windows.take(duplicates)[::-1])]
    sizes = sizes[sizes > 1]
    first_indices = np.repeat(duplicates[np.cumsum(sizes) - sizes], sizes)
    is_later_doc = windows.docs[duplicates] != windows.docs[first_indices]
    is_boundary = np.zeros(len(duplicates), bool)
    boundaries = _run_starts(
        first_indices, is_later_doc, windows.places[duplicates] // block_size
    )
    is_boundary[boundaries] = is_boundary[boundaries - 1] = True
    keep_mask = np.ones(len(order), bool)
    keep_mask[duplicates] = is_boundary & ~is_later_doc
    readers = windows.take(duplicates[is_later_doc])
    sources = windows.take(first_indices[is_later_doc])
    spans = [
        side.places + offset for side in (readers, sources) for offset in (0, width)
    ]
    return windows.take(keep_mask), _merge(
        [np.stack([readers.docs, sources.docs, *spans], axis=1)], block_size
    )


def _merge(parts: list[np.ndarray], block_size: int) -> np.ndarray:
    """Merge the routes of each (reader block, source block) pair into one route that covers all their spans."""
    routes = np.concatenate(parts)
    readers, sources, reader_starts, _, source_starts, _ = routes.T
    keys = (source_starts // block_size, reader_starts // block_size, sources, readers)
    order = np.lexsort(keys)
    columns = routes[order].T
    starts = _run_starts(*(key[order] for key in keys))
    reducers = (np.minimum, np.maximum) * 3
    return np.stack(
        [
            reducer.reduceat(values, starts)
            for reducer, values in zip(reducers, columns)
        ],
        axis=1,
    )


def _batch_by_size(
    parts: Iterator, size_fn: Callable[..., int], flush_threshold: int
) -> Iterator[list]:
    batch, size = [], 0
    for part in parts:
        batch.append(part)
        size += size_fn(part)
        if size > flush_threshold:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _resolve_bucket(
    payloads: Iterator[bytes], width: int, block_size: int
) -> Iterator[np.ndarray]:
    """Yield one bucket's routes, keeping only its distinct fingerprints and one batch of new windows in memory."""
    parts, n_pending = [], 0
    for payload in payloads:
        parts.append(_Windows.unpack(payload))
        n_pending += len(parts[-1].prints)
        if n_pending > _WINDOW_BATCH_SIZE:
            first_occurrences, routes = _resolve_sources(parts, width, block_size)
            parts, n_pending = [first_occurrences], 0
            yield routes
    yield _resolve_sources(parts, width, block_size)[1]


def _unpack_routes(payloads: Iterator[bytes]) -> Iterator[np.ndarray]:
    while buffer := b"".join(islice(payloads, 1000)):
        yield np.frombuffer(buffer, np.int64).reshape(-1, len(_ROUTE_COLUMNS))
