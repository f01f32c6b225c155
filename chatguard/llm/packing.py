"""Packing token sequences into as few fixed-length sequences as possible.

Only the histogram of lengths decides how a packing looks, so the plan is made
from the histogram (at most one row per length) and the rows are placed by it:

1. A configuration is a set of lengths that fits one sequence.  The linear
   program over all configurations - as few sequences as possible that hold
   every length as often as it occurs - is solved by multiplicative weights:
   each length has a price, a knapsack over the capacity finds the
   configuration worth most at these prices, and lengths it covers get cheaper.
2. The fractional solution is rounded down to whole sequences, and what
   remains is placed best-fit, longest first, into the smallest gap that
   takes it.
3. The plan says which ranks of each length go to which sequences.  Rows get
   their rank within their length and look up their place.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAPACITY = 4096
ROUNDS = 150     # configurations priced for the linear program
SHARE = 0.25     # of what a configuration could fill, given to it per round
STEP = 2.0       # how strongly a covered length gets cheaper


def _best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> dict[int, int]:
    """Index -> copies of the lengths whose prices add up to most within the
    capacity (an unbounded knapsack)."""
    worth = np.zeros(capacity + 1)
    pick = np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fitting = int(np.searchsorted(lengths, room, side="right"))
        values = prices[:fitting] + worth[room - lengths[:fitting]]
        best = int(np.argmax(values))
        if values[best] > worth[room - 1]:
            worth[room], pick[room] = values[best], best
        else:
            worth[room], pick[room] = worth[room - 1], -1
    chosen: dict[int, int] = {}
    room = capacity
    while room > 0:
        if pick[room] < 0:
            room -= 1
            continue
        chosen[int(pick[room])] = chosen.get(int(pick[room]), 0) + 1
        room -= int(lengths[pick[room]])
    return chosen


def solve_configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int = CAPACITY,
                         rounds: int = ROUNDS) -> list[tuple[dict[int, int], float]]:
    """Fractional packing: configurations and how many sequences take each.

    ``lengths`` ascend.  Prices start in proportion to length.  Each round
    gives the configuration worth most a share of the sequences that its
    scarcest length could fill, and discounts the lengths by how much of their
    need is covered.  In the end all amounts are scaled so that no length is
    used more often than it occurs.
    """
    logs = np.log(lengths / capacity)
    covered = np.zeros(len(lengths))
    amounts: dict[tuple, float] = {}
    for _ in range(rounds):
        configuration = tuple(_best_configuration(lengths, np.exp(logs - STEP * covered), capacity).items())
        amount = SHARE * min(counts[i] / n for i, n in configuration)
        amounts[configuration] = amounts.get(configuration, 0) + amount
        for i, n in configuration:
            covered[i] += n * amount / counts[i]
    most = max(1.0, covered.max())
    return [(dict(configuration), amount / most) for configuration, amount in amounts.items()]


@dataclass
class PackingPlan:
    """Where the ranks of each length go.

    ``runs[length]`` lists ``(first rank, first sequence, offset)``: ranks
    from there on go to consecutive sequences at that offset, until the next
    run begins.  Its size depends on the number of lengths, not of rows.
    """

    sequences: int = 0
    runs: dict[int, list[tuple[int, int, int]]] = field(default_factory=dict)


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY, rounds: int = ROUNDS) -> PackingPlan:
    """Plan a packing of ``histogram[length]`` pieces of each length."""
    wanted = {length: n for length, n in sorted(histogram.items()) if n > 0}
    if any(not 0 < length <= capacity for length in wanted):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = PackingPlan(runs={length: [] for length in wanted})
    if not wanted:
        return plan
    placed = dict.fromkeys(wanted, 0)
    # Gaps in ascending order: (room, first sequence, number of such sequences).
    gaps: list[tuple[int, int, int]] = []

    def put(length: int, first: int, n: int, offset: int) -> None:
        plan.runs[length].append((placed[length], first, offset))
        placed[length] += n

    lengths, counts = np.array(list(wanted)), np.array(list(wanted.values()))
    for configuration, amount in solve_configurations(lengths, counts, capacity, rounds):
        whole = int(amount)
        if whole < 1:
            continue
        offset = 0
        for i, n in sorted(configuration.items(), reverse=True):
            for _ in range(n):
                put(int(lengths[i]), plan.sequences, whole, offset)
                offset += int(lengths[i])
        if offset < capacity:
            bisect.insort(gaps, (capacity - offset, plan.sequences, whole))
        plan.sequences += whole

    for length in sorted(wanted, reverse=True):
        while (left := wanted[length] - placed[length]) > 0:
            at = bisect.bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                room, first, n = gaps.pop(at)
            else:
                room, first, n = capacity, plan.sequences, -(-left // (capacity // length))
                plan.sequences += n
            used = min(n, left)
            put(length, first, used, capacity - room)
            if room > length:
                bisect.insort(gaps, (room - length, first, used))
            if used < n:
                bisect.insort(gaps, (room, first + used, n - used))
    return plan


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY,
         rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of 1 to ``capacity`` tokens.

    Sequences are filled from 0 without gaps.  ``pieces`` is read twice and
    must give the same rows both times, as a stored table does.  Ranks within
    a length are counted per file split first, so a length that most rows
    share does not gather in one task.  Columns named ``sequence_id`` or
    ``offset`` are replaced; without rows the result is empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    plan = plan_packing(histogram, capacity, rounds)
    slice_of = F.pmod(F.xxhash64(*[F.col(c) for c in pieces.columns]), F.lit(max(1, sum(histogram.values()) // 50_000)))
    sliced = pieces.withColumn("_slice", slice_of)
    before = sliced.groupBy(length, "_slice").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(Window.partitionBy(length).orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    ranked = (sliced.withColumn("_rank", F.row_number().over(
        Window.partitionBy(length, "_slice").orderBy(*[c for c in pieces.columns if c != length])) - 1)
        .join(before, [length, "_slice"])
        .withColumn("_rank", F.col("_rank") + F.col("_before")))

    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tables = {n: np.array(runs, dtype=np.int64).reshape(-1, 3) for n, runs in plan.runs.items()}
        for lengths, ranks in batches:
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for n, rows in lengths.groupby(lengths).indices.items():
                rank = ranks.to_numpy()[rows]
                run = tables[n][np.searchsorted(tables[n][:, 0], rank, side="right") - 1]
                sequence[rows], offset[rows] = run[:, 1] + rank - run[:, 0], run[:, 2]
            yield pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = F.pandas_udf(place, "sequence_id bigint, offset bigint")
    return (ranked.withColumn("_place", placed(F.col(length), F.col("_rank")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
