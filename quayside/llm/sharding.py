"""Deterministically shuffle a corpus into shards using a keyed permutation of its row numbers.

A Feistel network permutes the integers below a power of four. Cycle walking (reapplying it until the result is below
the row count) restricts it to valid row numbers (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
A row's shard and slot can be computed from its row number, and vice versa. A reader can therefore resume in the
middle of a shard without a stored index.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    struct,
)

from quayside.llm.arrays import GOLDEN_GAMMA, mix64
from quayside.llm.tables import materialize
from quayside.operators.ordered import with_rank

_STAGES = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``."""

    size: int
    seed: int = 0

    def positions(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, self._keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted positions back to the original numbers. This is the inverse of ``positions``."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return mix64(
            mix64(np.array([self.seed % 2**64], np.uint64))
            + np.arange(1, _STAGES + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def _walk(self, inputs: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Cycle-walk the Feistel network. Its domain is at most ``4 * size``, so walks average at most four steps."""
        values = np.array(inputs).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, -(-(self.size - 1).bit_length() // 2))
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Set zero-based ``row_number``, ``shard`` and ``slot`` columns. Shard sizes differ by at most one row.

    Rows are numbered by ``order_by`` ascending, nulls first, so the result doesn't depend on the storage layout. Tied
    rows get consecutive numbers in no particular order. The row number for a given slot is
    ``Permutation(row count, seed).numbers([slot * n_shards + shard])``.
    """
    # Nest the input in a struct to avoid column name collisions. The last key is a unique tiebreaker, so groups of
    # tied rows can be split however large they are.
    keys = {f"key_{i}": col(name) for i, name in enumerate(order_by)} | {
        "tie": monotonically_increasing_id()
    }
    payload = struct(
        *(
            df[f"`{name}`"]
            for name in df.columns
            if name not in ("row_number", "shard", "slot")
        )
    )
    keyed = materialize(
        df.select(
            payload.alias("row"), *(key.alias(name) for name, key in keys.items())
        ),
        "shard-input",
    )
    permutation = Permutation(keyed.count(), seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    numbered = with_rank(keyed, [], list(keys)).select(
        "row", (col("place") - 1).alias("row_number")
    )
    return numbered.withColumn("position", permute("row_number")).select(
        "row.*",
        "row_number",
        (col("position") % n_shards).cast("int").alias("shard"),
        expr(f"position div {n_shards}").alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
