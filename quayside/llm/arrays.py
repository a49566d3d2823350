"""Array helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 128


class Ragged(NamedTuple):
    """A ragged array stored as flat values and offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        return cls.of_sizes(
            lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64 since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def lists(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def where(self, keep: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(keep)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        sizes = self.sizes[row_indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[row_indices], sizes)], sizes
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self.offsets) - 1)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals


def value_counts_per_row(elements: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct elements and their counts."""
    sorted_rows = Ragged(elements.values.copy(), elements.offsets)
    for row in sorted_rows.lists():
        row.sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[sorted_rows.offsets] = True
    return sorted_rows.where(is_first[:-1]), np.diff(np.flatnonzero(is_first))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of at most ``size`` bytes of ``text``, not counting each chunk's first row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        chunk_starts = np.flatnonzero(np.diff(cumulative_bytes // size, prepend=-1))
        for start, stop in pairwise([*chunk_starts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)
