"""Inverted lists packed into few rows, so that a shuffle moves arrays instead of single postings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tabprep.llm.text_hashes import string_bytes

# Parts into which the keys are dealt; an upper bound for the tasks that share a shuffle.
BUCKETS = 1024
TEXT_BYTES = 4 << 20

PACKED = "bucket int, keys binary, owners binary, places binary"


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with a few MB of text each: the rows, their bytes and their offsets."""
    for batch in batches:
        data, offsets = string_bytes(batch["text"])
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + TEXT_BYTES, side="right")) - 1)
            yield batch.slice(low, high - low), data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            low = high


def pack(keys: np.ndarray, owners: np.ndarray, places: np.ndarray, by: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each bucket of the keys, or of ``by``. Owners stay together, which compresses well."""
    bucket = ((keys if by is None else by).astype(np.uint64) % np.uint64(BUCKETS)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, keys, owners, places = bucket[order], keys[order], owners[order], places[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1)) if len(bucket) else np.empty(0, dtype=np.int64)
    ends = np.append(cuts[1:], len(bucket))
    parts = [
        pa.array([c[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)] if len(cuts) else [], pa.binary())
        for c in (keys.astype(np.uint64), owners.astype(np.int64), places.astype(np.int32))
    ]
    return pa.RecordBatch.from_arrays([pa.array(bucket[cuts], pa.int32()), *parts], names=["bucket", "keys", "owners", "places"])


def unpack(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys, owners and places of a task."""
    columns: tuple[list, ...] = ([], [], [])
    for batch in batches:
        for name, out in zip(("keys", "owners", "places"), columns, strict=True):
            out.append(string_bytes(batch[name])[0].tobytes())
    kinds = (np.uint64, np.int64, np.int32)
    return tuple(np.frombuffer(b"".join(c), dtype=kind) for c, kind in zip(columns, kinds, strict=True))


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, int)
    return start, np.diff(np.append(start, len(ordered)))
