"""Pack document pieces into fixed-size training sequences using bulk-synchronous best-fit bin packing.

Each superstep processes all pending pieces and all gaps (the remaining capacity of open sequences) at once:

1. Sort pieces and gaps together by descending size and partition them into ranges of one size each. Frequent sizes
   are split across several ranges.
2. Compute a prefix sum in that order, adding each gap's slots and subtracting one per piece. Each range computes its
   own part, starting from a carry derived from the per-range row counts.
3. Match each piece to the slot at the same level of the prefix sum, as in bracket matching. That slot is its
   successor: the smallest free slot that fits. When pieces compete for a slot, the first-ranked (longer) piece
   gets it and the others get the next smallest.
4. Shrink each gap by the total size of the pieces placed in it.

New sequences are opened only when a counting lower bound requires them. Packing efficiency is close to sequential
best-fit decreasing. A run takes about ten supersteps, which shuffle only ids and sizes.
"""

from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from quayside.llm.arrays import Ragged
from quayside.llm.tables import TempTables, shuffle_partitions, materialize

# Maximum number of ranges per size. The number of ranges is always a power of two.
_MAX_RANGES = 2**12
_ROWS_PER_FILE = 100_000

# State row kinds. A gap sorts before pieces of the same size, since they fit into it. ``id`` is the piece id for a
# piece and the sequence id for a gap.
_GAP, _WAITING, _PLACED = 0, 1, 2

# Counts the rows in each range. The number of ranges per size scales with its row count, and rows are assigned by id.
_RANGE_COUNTS_SQL = f"""
WITH finest AS (
    SELECT kind, size, id % {_MAX_RANGES} AS split, count(*) AS n_rows
    FROM {{state}} WHERE kind != {_PLACED} GROUP BY ALL
), sized AS (
    SELECT *, ceil(sum(n_rows) OVER (PARTITION BY kind, size) / {{rows_per_range}}) AS n_ranges FROM finest
)
SELECT kind, size, split % bigint(pow(2, ceil(log2(n_ranges)))), sum(n_rows) FROM sized GROUP BY ALL
"""

# Computes the next state, including the newly placed pieces. The prefix sum crosses a level at most twice per size, so
# each level's window partition has at most 2 * capacity rows.
_SUPERSTEP_SQL = f"""
WITH unsettled AS (
    SELECT kind, id, size FROM {{state}} WHERE kind != {_PLACED}
    UNION ALL
    SELECT {_GAP}, id, {{capacity}} FROM {{opened}}
), ranged AS (
    SELECT /*+ BROADCAST(sizes) */ kind, id, size, slots, int(id % cardinality(carries)) AS split,
        carries[split] AS carry, floors[split] AS floor
    FROM unsettled JOIN {{sizes}} AS sizes USING (kind, size)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind, size, split ORDER BY id) AS rank FROM ranged
), swept AS (
    SELECT *, carry + if(kind = {_GAP}, rank * slots, 1 - rank) AS top FROM ranked
), matched AS (
    SELECT kind, id, size, lag(id) OVER on_level AS sequence, lag(size) OVER on_level AS gap
    FROM (SELECT *, explode(sequence(greatest(top - slots, floor) + 1, top)) AS level FROM swept WHERE top > floor)
    WINDOW on_level AS (PARTITION BY level ORDER BY size DESC, kind)
), filled AS (
    SELECT *, gap - sum(size) OVER in_sequence AS free, lead(id) OVER in_sequence IS NULL AS is_last
    FROM matched
    WHERE kind = {_WAITING}
    WINDOW in_sequence AS (PARTITION BY sequence ORDER BY size DESC, id)
), changed (kind, id, size, sequence, offset) AS (
    SELECT stack(
        2,
        {_PLACED}, id, size, sequence, {{capacity}} - free - size,
        {_GAP}, sequence, if(is_last, free, 0), 0L, 0L
    )
    FROM filled
)
SELECT * FROM changed WHERE size > 0
UNION ALL
SELECT kind, id, size, 0, 0 FROM swept WHERE top <= floor
"""


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to rows with a ``length``. Sequences are filled contiguously from offset 0.

    Every row is placed separately, including duplicates. Rows whose length is null or outside 1 to ``capacity`` get
    nulls. Pieces of equal length are interchangeable and are placed in input order.
    """
    key = f"piece_{uuid4().hex}"
    keyed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            key, monotonically_increasing_id()
        ),
        "pieces",
    )
    short_pieces = keyed.where(col("length").between(1, capacity - 1))
    with TempTables(pieces.sparkSession, "packing") as temp:
        pending = short_pieces.selectExpr(f"{key} as id", "bigint(length) as size")
        placements = materialize(
            _best_fit(pending, capacity, temp).toDF(key, "sequence_id", "offset"),
            "places",
        )

    # A full-length piece is its own sequence and needs no shuffle. Negative ids avoid collisions with packed sequences.
    is_full = col("length") == capacity
    other_pieces = keyed.where(
        ~col("length").between(1, capacity - 1) | col("length").isNull()
    )
    passthrough = other_pieces.withColumns(
        {"sequence_id": when(is_full, -1 - col(key)), "offset": when(is_full, 0)}
    )
    return short_pieces.join(placements, key).unionByName(passthrough).drop(key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, boundaries``: each sequence's concatenated ``ids`` and its pieces' start offsets."""
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return grouped.select(
        "sequence_id",
        concatenated.alias("ids"),
        col("parts.offset").alias("boundaries"),
    )


def _best_fit(pending: DataFrame, capacity: int, temp: TempTables) -> DataFrame:
    """Pack pieces given as ``id, size`` and return their placements as ``id, sequence, offset``."""
    spark, new_ids = pending.sparkSession, range(0)
    # Limits the collected and broadcast counts to two per size plus two per shuffle partition.
    rows_per_range = pending.count() // shuffle_partitions(spark) + 1
    states = [
        pending.selectExpr(
            f"{_WAITING} as kind", "id", "size", "0L as sequence", "0L as offset"
        )
    ]
    while True:
        range_counts = spark.sql(
            _RANGE_COUNTS_SQL, state=states[-1], rows_per_range=rows_per_range
        ).toArrow()
        counts = np.column_stack([column.to_numpy() for column in range_counts.columns])
        if _WAITING not in counts[:, 0]:
            return (
                reduce(DataFrame.union, states)
                .where(f"kind = {_PLACED}")
                .select("id", "sequence", "offset")
            )

        new_ids = range(
            new_ids.stop, new_ids.stop + _sequences_needed(counts, capacity)
        )
        n_splits = min(2 ** (len(new_ids) // rows_per_range).bit_length(), _MAX_RANGES)
        new_counts = [
            [_GAP, capacity, (new_ids.start + i) % n_splits, len(new_ids[i::n_splits])]
            for i in range(n_splits)
        ]
        n_files = int(counts[:, -1].sum()) // _ROWS_PER_FILE + 1
        next_state = spark.sql(
            _SUPERSTEP_SQL,
            state=states[-1],
            opened=spark.range(
                new_ids.start, new_ids.stop, numPartitions=min(n_splits, n_files)
            ),
            sizes=spark.createDataFrame(
                _compute_range_carries(np.vstack([counts, new_counts]))
            ),
            capacity=capacity,
        )
        states.append(temp.store(next_state.coalesce(n_files)))


def _sequences_needed(counts: np.ndarray, capacity: int) -> int:
    """Return the minimum number of new sequences so that, for every length, all pieces at least that long have a slot.

    Once only short pieces remain, which pack with little waste in any order, their total token count must also fit.
    """
    kind, size, _, count = counts.T
    pieces, gaps = (
        np.bincount(size, count * (kind == k), capacity + 1).astype(np.int64)
        for k in (_WAITING, _GAP)
    )
    sizes = np.arange(capacity + 1)
    lengths = np.flatnonzero(pieces)
    cum_pieces, cum_gaps, cum_excess = (
        np.cumsum(x[::-1])[::-1] for x in (pieces, gaps, (pieces - gaps) * sizes)
    )
    slot_deficit = cum_pieces[lengths] - [
        cum_gaps[length::length].sum() for length in lengths
    ]
    slot_bound = np.max(-(-slot_deficit // (capacity // lengths)))
    token_bound = -(-cum_excess.max() // capacity)
    return int(max(0, slot_bound, token_bound if lengths[-1] <= capacity // 4 else 0))


def _compute_range_carries(counts: np.ndarray) -> pa.Table:
    """Build the per-size prefix-sum lookup table. Gaps too small for any piece are dropped, closing their sequences.

    ``slots`` is the number of pieces a gap is guaranteed to hold. ``carries`` are the prefix sums at the start of each
    range, and ``floors`` are the levels at or below which each range's rows stay unmatched.
    """
    lengths = np.unique(counts[counts[:, 0] == _WAITING, 1])
    usable = counts[counts[:, 1] >= lengths[0]]
    kind, size, split, count = usable[
        np.lexsort((usable[:, 2], usable[:, 0], -usable[:, 1]))
    ].T
    slots = size // lengths[np.searchsorted(lengths, size, side="right") - 1]
    delta = np.where(kind == _GAP, count * slots, -count)
    prefix_sum = np.cumsum(delta)
    carry = prefix_sum - delta
    floor = np.where(
        kind == _GAP,
        np.minimum.accumulate(prefix_sum[::-1])[::-1],
        np.minimum.accumulate(carry),
    )

    # Any power-of-two modulus above a size's highest split assigns its ids to the same ranges.
    last_indices = np.flatnonzero(np.diff(2 * size - kind, append=0))
    n_ranges = 2 ** np.frexp(split[last_indices])[1]
    levels = Ragged.of_sizes(np.zeros((2, n_ranges.sum()), np.int64), n_ranges)
    levels.values[
        :, levels.offsets[np.searchsorted(last_indices, np.arange(len(size)))] + split
    ] = (carry, floor)
    carries, floors = (
        Ragged(values, levels.offsets).to_arrow() for values in levels.values
    )
    return pa.table(
        [kind[last_indices], size[last_indices], slots[last_indices], carries, floors],
        "kind size slots carries floors".split(),
    )
