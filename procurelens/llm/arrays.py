"""NumPy and Arrow helpers for code that runs inside Spark tasks.

Ragged arrays are stored as flat values plus offsets (`bounds`): row i is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Process texts in slices of about this size to keep temporary arrays small and in the CPU cache.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `batch_fn` on slices of whole texts. `batch_fn` must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[row_slice])
                for row_slice in _slice_by_bytes(texts, SLICE_BYTES)
            ]
        )

    return arrow_udf(apply, result_type)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty batches with about `size` bytes of `text` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _slice_by_bytes(batch["text"], size)
    )


def _slice_by_bytes(texts: pa.Array, size: int) -> list[slice]:
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    return [
        slice(*span)
        for span in pairwise(
            find_run_bounds(counts_to_bounds(row_sizes)[:-1] // size).tolist()
        )
    ]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def counts_to_bounds(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert per-row element counts to row offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row's values into one binary blob without copying them."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack `to_blobs` output into flat values and row offsets, treating null as an empty row."""
    parts = to_utf8_bytes(blobs)
    values = np.frombuffer(b"".join(parts), dtype)
    return values, counts_to_bounds([len(part) for part in parts]) // values.itemsize


def to_lists(bounds: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build one list of structs per row from flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def make_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate deterministic pseudorandom odd multipliers. Each permutes the unsigned integers of any bit width."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)
