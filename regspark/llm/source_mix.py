"""Mix sources to target weights by balanced sampling (the cube method)."""

from __future__ import annotations

import math
import random
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


#: Documents of a source that are decided together at its end, and how often that is tried.
LANDING = 24
TRIALS = 64


def weighted_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target``: each source's share of the sum of all sizes, by weight.

    ``sizes`` has one row per source with ``source_size`` and ``weight`` (above
    0).  No target exceeds ``most`` times its source's size; what a source
    can't take is shared by weight among the others.  With the sources in the
    order in which they fill up, the level at which the sum is reached is the
    highest of the levels that each one would see with those before it full.
    """
    size, weight = F.col("source_size"), F.col("weight")
    by_fill = Window.orderBy(size / weight, weight)
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum(size).over(everything) - most * F.coalesce(F.sum(size).over(before), F.lit(0)))
             / F.sum(weight).over(onward))
    return (sizes.withColumn("mix_level", level)
            .withColumn("target", F.least(most * size,
                                          weight * F.max("mix_level").over(everything)))
            .drop("mix_level"))


def mix_sources(docs: DataFrame, targets: DataFrame, key: str = "doc_id",
                rows_per_block: int = 5_000, seed: int = 1) -> DataFrame:
    """Add ``copies``: how often the mix takes each document.

    ``docs`` has ``source`` and ``size``; ``targets`` has ``source`` (NULL is a
    source too), ``source_size`` and ``target``.  A document is taken the whole
    part of its source's ratio target / source_size, and once more with the
    fractional part as its probability.

    Those probabilities are moved to 0 or 1 three at a time along the one
    direction that keeps both their sum (documents) and their size-weighted sum
    (tokens), so both totals hold exactly.  Two documents can stay undecided; they
    are drawn with their probabilities.  For the ``LANDING`` last documents of a
    source, all of them if it is small, this is done ``TRIALS`` times over, and the
    draw that comes nearest to the words still due counts.  It may end above or
    below them.  A NULL size counts as 0.  Blocks of about ``rows_per_block``
    documents are decided independently.  A source of one block lands at once,
    whatever the others need; the undecided documents of larger sources meet in
    the next pass.  Blocks and chances follow from a hash of the document, so
    reruns agree.  Tasks keep a few documents at a time.
    """
    columns = [c for c in docs.columns if c not in ("copies", "target", "source_size")]
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # ratios that differ from a whole number by rounding alone are whole
    ratio = F.round(ratio, 9)
    goals = targets.select(F.col("source").alias("mix_source"), ratio.alias("mix_ratio"))
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col("size"))
    open_docs = (
        docs.select(*(f"`{c}`" for c in columns))
        .join(goals, F.col("source").eqNullSafe(F.col("mix_source")))
        .withColumn("mix_whole", F.floor("mix_ratio"))
        .withColumn("mix_chance", F.col("mix_ratio") - F.col("mix_whole"))
        .withColumn("mix_draw", draw).drop("mix_source", "mix_ratio"))
    counts = docs.groupBy("source").count()
    decided = None
    while True:
        blocks = counts.select(F.col("source").alias("mix_source"),
                               F.ceil(F.col("count") / rows_per_block).alias("mix_blocks"))
        last = (blocks.agg(F.max("mix_blocks")).first()[0] or 1) == 1
        block = F.pmod(F.xxhash64("mix_draw"), F.col("mix_blocks"))
        dealt = (open_docs.join(blocks, F.col("source").eqNullSafe(F.col("mix_source")))
                 .withColumn("mix_block", F.xxhash64("source", block))
                 .withColumn("mix_lands", F.col("mix_blocks") == 1)
                 .drop("mix_source", "mix_blocks").repartition("mix_block")
                 .sortWithinPartitions("mix_block", "mix_draw", key, "size"))
        moved = materialize(dealt.mapInArrow(_move_to_corners, dealt.schema))
        whole = moved.where("mix_chance in (0, 1)")
        decided = whole if decided is None else decided.unionByName(whole)
        if last:
            break
        open_docs = moved.where("mix_chance not in (0, 1)").drop("mix_block", "mix_lands")
        counts = open_docs.groupBy("source").count()
    return decided.select(*(f"`{c}`" for c in columns),
                          (F.col("mix_whole") + F.col("mix_chance")).cast("int").alias("copies"))


def _move_to_corners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle the ``mix_chance`` of rows that come sorted by ``mix_block``.

    Blocks with ``mix_lands`` leave no document undecided.
    """
    queue: deque[list] = deque()  # chance, size, draw, batch, row; the last rows seen
    moving: list[list] = []
    block, land = None, False

    def settled(rows: list[list]) -> Iterator[pa.RecordBatch]:
        """The given rows with their new chances, one batch per batch of origin."""
        for batch in {id(r[3]): r[3] for r in rows}.values():
            own = [r for r in rows if r[3] is batch]
            out = batch.take(pa.array([r[4] for r in own]))
            at = out.schema.get_field_index("mix_chance")
            yield out.set_column(at, out.schema.field(at), pa.array([float(r[0]) for r in own]))

    def end_block() -> list[list]:
        rest = [*moving, *queue]
        return _land(rest) if land else rest

    for batch in batches:
        done = []
        columns = (batch[c].to_pylist() for c in (
            "mix_block", "mix_lands", "mix_chance", "size", "mix_draw"))
        for row, (own_block, lands, chance, size, draw) in enumerate(zip(*columns)):
            size = size or 0
            if own_block != block:
                done += end_block()
                moving, block, land = [], own_block, lands
                queue.clear()
            unit = [chance, size, (draw % 2 ** 32) / 2 ** 32, batch, row]
            if chance in (0.0, 1.0):
                done.append(unit)
                continue
            queue.append(unit)
            if len(queue) > (LANDING if land else 0):
                moving.append(queue.popleft())
            if len(moving) == 3:
                _step(moving)
                done += [u for u in moving if u[0] in (0.0, 1.0)]
                moving = [u for u in moving if u[0] not in (0.0, 1.0)]
        yield from settled(done)
        # keep only the row itself of what is carried over
        for u in (*moving, *queue):
            u[3:] = [u[3].take(pa.array([u[4]])), 0]
    yield from settled(end_block())


def _step(units: list[list]) -> None:
    """Move three chances until one is 0 or 1; their sum and size-weighted sum stay."""
    a, b, c = (u[1] for u in units)
    way = (b - c, c - a, a - b) if (a != b or b != c) else (1, -1, 0)
    up = min(((1 - u[0]) if w > 0 else u[0]) / abs(w) for u, w in zip(units, way) if w)
    down = min((u[0] if w > 0 else (1 - u[0])) / abs(w) for u, w in zip(units, way) if w)
    length = up if units[-1][2] * (up + down) < down else -down
    for u, w in zip(units, way):
        moved = u[0] + length * w
        u[0] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved


def _land(units: list[list]) -> list[list]:
    """Decide the last documents of a source by the draw that meets their words best."""
    open_units = [u for u in units if u[0] not in (0.0, 1.0)]
    due = sum(u[0] * u[1] for u in open_units)
    dice = random.Random(repr([u[2] for u in open_units]))
    nearest, chosen = math.inf, []
    for _ in range(TRIALS):
        tried = [[u[0], u[1], dice.random(), i] for i, u in enumerate(open_units)]
        dice.shuffle(tried)
        moving, taken = [], []
        for unit in tried:
            moving.append(unit)
            if len(moving) == 3:
                _step(moving)
                taken += [u for u in moving if u[0] == 1.0]
                moving = [u for u in moving if u[0] not in (0.0, 1.0)]
        taken += [u for u in moving if dice.random() < u[0]]
        missed = abs(due - sum(u[1] for u in taken))
        if missed < nearest:
            nearest, chosen = missed, [u[3] for u in taken]
    for i, unit in enumerate(open_units):
        unit[0] = float(i in chosen)
    return units
