"""Shards of equal row counts by consistent hashing with bounded loads.

Shards own points on a ring of hash cells, and each row belongs to the next point at or after its own cell. A shard
takes no more than its share of all rows; rows that reach a full shard continue clockwise to the next point whose
shard still has room. So row counts differ by one at most, and rows move only if their shard, or one
behind them on the ring, changes its share.

Rows are never sorted as a whole: the ring has a fixed number of cells, their row counts decide how many rows
of each arc go where, and the rank of a row within its own cell does the rest.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.llm.storage import without

CELLS = 1 << 16
POINTS_PER_SHARD = 64

_SPANS = "cell int, from_rank long, to_rank long, shard int, slot_shift long"


def ring_points(shards: int, points: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """The ring's points as sorted pairs of cell and shard; a cell has one owner at most."""
    owner: dict[int, int] = {}
    for shard in range(shards):
        for k in range(points):
            digest = hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=8).digest()
            owner.setdefault(int.from_bytes(digest) % CELLS, shard)
    return sorted(owner.items())


def place_arcs(rows: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int]]:
    """Fill shards from arcs of a ring, as ``(arc, from rank, to rank, shard)``.

    ``rows`` counts the rows of each arc and ``owners`` names the shard at its end. First every shard takes what its
    own arcs hold; what is beyond its capacity moves on to the next arc whose shard has room.
    """
    total = sum(rows)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    placed, taken = [], [0] * len(rows)
    for arc, (n, shard) in enumerate(zip(rows, owners, strict=True)):
        taken[arc] = min(n, room[shard])
        room[shard] -= taken[arc]
        if taken[arc]:
            placed.append((arc, 0, taken[arc], shard))
    for arc, n in enumerate(rows):
        step = 1
        while taken[arc] < n:
            shard = owners[(arc + step) % len(owners)] if step < len(owners) else max(range(shards), key=room.__getitem__)
            more = min(n - taken[arc], room[shard])
            if more:
                placed.append((arc, taken[arc], taken[arc] + more, shard))
                room[shard] -= more
                taken[arc] += more
            step += 1
    return placed


def cell_spans(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each cell go to which shard: ``(cell, from rank, to rank, shard, slot of rank 0)``."""
    points = ring_points(shards)
    ends = [at for at, _ in points]
    rows, cells_of = [0] * len(points), [[] for _ in points]
    for cell in sorted(counts):
        arc = bisect_left(ends, cell) % len(points)
        cells_of[arc].append((cell, rows[arc]))
        rows[arc] += counts[cell]
    spans, slots = [], [0] * shards
    for arc, start, end, shard in place_arcs(rows, [owner for _, owner in points], shards):
        for cell, before in cells_of[arc]:
            first, last = max(start, before), min(end, before + counts[cell])
            if first < last:
                spans.append((cell, first - before, last - before, shard, slots[shard] - (first - before)))
                slots[shard] += last - first
    return spans


def assign_shards(frame: DataFrame, keys: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to the rows of ``frame``.

    ``keys`` are the columns whose values place a row on the ring; null is a value like any other. Rows that are equal
    in all of them share a cell, where it is open which of them goes where. Columns of ``frame`` called ``shard``
    or ``slot`` are replaced. An empty frame stays empty.
    """
    frame = frame.drop("shard", "slot")
    place, cell, rank = (without(frame, f"ring_{x}", "shard", "slot") for x in ("place", "cell", "rank"))
    placed = frame.withColumn(place, F.xxhash64(*keys)).withColumn(cell, F.shiftrightunsigned(place, 48).cast("int"))
    # The driver gets one small row for each cell at most, whatever the size of the table.
    counts = {row[0]: row[1] for row in placed.groupBy(cell).count().collect()}
    spans = frame.sparkSession.createDataFrame(cell_spans(counts, shards), _SPANS).select(F.struct("*").alias("ring_span"))
    ranked = placed.withColumn(rank, F.row_number().over(Window.partitionBy(cell).orderBy(place)) - 1)
    span = F.col("ring_span")
    return ranked.join(
        F.broadcast(spans),
        (F.col(cell) == span["cell"]) & (F.col(rank) >= span["from_rank"]) & (F.col(rank) < span["to_rank"]),
    ).select(*(F.col(f"`{c}`") for c in frame.columns), span["shard"].alias("shard"), (F.col(rank) + span["slot_shift"]).alias("slot"))
