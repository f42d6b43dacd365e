"""Buckets of the terms of many rows at once, by array operations on their bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

CHUNK_BYTES = 1 << 22  # of text hashed at once; a longer text is hashed alone


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of 31 and of its inverse, modulo 2^32."""
    factors = np.full((2, n), [[31], [pow(31, -1, 1 << 32)]], np.uint32)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint32))


def utf16_units(data: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """UTF-16 code units of UTF-8 bytes, and how many of them come before each byte and
    before the end (None if every byte is one)."""
    if data.max(initial=0) < 0x80:
        return data, None
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    a, b, c, d = padded[lead], *(padded[lead + i] & 63 for i in (1, 2, 3))
    points = np.select([a < 0x80, a < 0xE0, a < 0xF0], [a, (a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c],
                       (a & 7) << 18 | b << 12 | c << 6 | d)
    width = 1 + (points > 0xFFFF)
    units, ends = np.repeat(points, width), np.cumsum(width)
    high = points[width == 2] - 0x10000
    units[ends[width == 2] - 2], units[ends[width == 2] - 1] = 0xD800 + (high >> 10), 0xDC00 + (high & 0x3FF)
    before = np.zeros(len(data) + 1, np.int64)
    before[lead + 1] = width
    return units, np.cumsum(before)


def term_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Java's ``String.hashCode``, unsigned, of the terms at these places of UTF-8 text."""
    units, before = utf16_units(data)
    if before is not None:
        starts, ends = before[starts], before[ends]
    powers, inverse = _powers(1 << max(len(units), CHUNK_BYTES - 1).bit_length())
    sums = np.zeros(len(units) + 1, np.uint32)
    np.cumsum(units * inverse[:len(units)], dtype=np.uint32, out=sums[1:])
    return (sums[ends] - sums[starts]) * powers[ends - 1]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with the bytes of their second column's texts, and where each begins (one more at the end)."""
    texts = batch.column(1).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield batch.slice(first, last - first), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def merge_entities(num_buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over ``entity_id, buckets, values`` with an entity's rows together: one row for each entity.

    Values of the same bucket add up.  Only the last entity is held from batch to
    batch, with at most one value per bucket however many rows it has.
    """

    def merged(rows: pa.RecordBatch, owner: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        if len(first) == rows.num_rows:
            return rows
        features = rows["buckets"]
        cells = np.repeat(owner - owner[0], features.value_lengths().to_numpy()) * num_buckets + features.flatten().to_numpy()
        cells, place = np.unique(cells, return_inverse=True)
        sums = np.bincount(place, rows["values"].flatten().to_numpy(), minlength=len(cells))
        offsets = pa.array(np.searchsorted(cells, np.arange(len(first) + 1) * num_buckets).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [rows["entity_id"].take(pa.array(first)), pa.ListArray.from_arrays(offsets, pa.array((cells % num_buckets).astype(np.int32))),
             pa.ListArray.from_arrays(offsets, pa.array(sums, pa.float64()))], ["entity_id", "buckets", "values"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.concat_batches([held.cast(batch.schema), batch])
            owner = batch["entity_id"].dictionary_encode("encode").indices.to_numpy().astype(np.int64)
            last = int(np.searchsorted(owner, owner[-1]))
            if last:
                yield merged(batch.slice(0, last), owner[:last])
            held = merged(batch.slice(last), owner[last:])
        if held is not None:
            yield held

    return run


def weigh_buckets(weights: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over ``entity_id, buckets, values``: the values times their buckets' weights (an array of all)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch["buckets"]
            values = batch["values"].flatten().to_numpy() * weights.value[features.flatten().to_numpy()]
            offsets = pa.array(np.concatenate([[0], np.cumsum(features.value_lengths().to_numpy())]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["entity_id"], features, pa.ListArray.from_arrays(offsets, pa.array(values, pa.float64()))],
                ["entity_id", "buckets", "values"])

    return run


def count_buckets(num_buckets: int, words: bool, pack: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over ``entity_id, text``: ``entity_id, bucket, n`` of the terms.

    With ``words`` the terms are what single spaces separate, counted for each row;
    otherwise every text is one term, and a null has a null bucket.  With ``pack``
    a text's words are one row ``entity_id, buckets, values``, in the order of the buckets.
    """
    if num_buckets <= 0 or num_buckets & (num_buckets - 1):
        raise ValueError("num_buckets must be a positive power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in _chunks(batch) if batch.num_rows else ():
                if words:
                    spaces = np.flatnonzero(data == 32)
                    starts = np.sort(np.concatenate([offsets[:-1], spaces + 1]))
                    ends = np.sort(np.concatenate([spaces, offsets[1:]]))
                    owner = np.repeat(np.arange(rows.num_rows), 1 + np.diff(np.searchsorted(spaces, offsets)))
                    found = term_hashes(data, starts, ends) & np.uint32(num_buckets - 1)
                    cells, n = np.unique(owner * num_buckets + found, return_counts=True)
                    owner, found = np.divmod(cells, num_buckets)
                    if pack:
                        offsets = pa.array(np.searchsorted(owner, np.arange(rows.num_rows + 1)).astype(np.int32))
                        yield pa.RecordBatch.from_arrays(
                            [rows.column(0), pa.ListArray.from_arrays(offsets, pa.array(found.astype(np.int32))),
                             pa.ListArray.from_arrays(offsets, pa.array(n.astype(np.float64)))], ["entity_id", "buckets", "values"])
                        continue
                    entities, buckets = rows.column(0).take(pa.array(owner)), pa.array(found.astype(np.int32))
                else:
                    found = term_hashes(data, offsets[:-1], offsets[1:]) & np.uint32(num_buckets - 1)
                    missing = rows.column(1).is_null().to_numpy(zero_copy_only=False)
                    entities, buckets, n = rows.column(0), pa.array(found.astype(np.int32), mask=missing), np.ones(len(found), np.int64)
                yield pa.RecordBatch.from_arrays([entities, buckets, pa.array(n)], ["entity_id", "bucket", "n"])

    return run
