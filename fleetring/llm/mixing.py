"""Interleave sources so that every stretch of the corpus has their target weights.

Each source is cut into blocks of equal size.  A source with weight w is due one
block in every 1 / w turns: its next block is released when its share of the turns
so far has passed the blocks before, and must come before its share passes the
block itself.  Taking the released block with the earliest deadline keeps every
source within one block of its share.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetring.llm.tables import running_total, without

# Blocks that the corpus is cut into, about; the plan has a row for each.
BLOCKS = 10_000
# Without given weights, a source weighs its size to this power.
SMOOTHING = 0.5


def schedule(blocks: dict[str | None, int], weights: dict[str | None, float]) -> list[str | None]:
    """The order in which sources give their blocks.

    When a source ends, the others share its weight from then on.  Sources
    without a weight come last, as if they weighed alike.
    """
    order: list[str | None] = []
    named = lambda s: (s is None, s or "")
    for group in ([s for s in blocks if weights.get(s, 0) > 0], [s for s in blocks if not weights.get(s, 0) > 0]):
        left = {s: blocks[s] for s in sorted(group, key=named) if blocks[s]}
        ahead = dict.fromkeys(left, 0.0)  # share of a block that a source is owed
        while left:
            total = math.fsum(weights.get(s, 0) or 1 for s in left)
            rate = {s: (weights.get(s, 0) or 1) / total for s in left}
            given, turn = dict.fromkeys(left, 0), 0
            window = lambda s: (max(0, math.floor((given[s] - ahead[s]) / rate[s] + 1e-9)), math.ceil((given[s] + 1 - ahead[s]) / rate[s] - 1e-9))
            rank = {s: i for i, s in enumerate(left)}
            waiting = [(*window(s), rank[s], s) for s in left]
            heapq.heapify(waiting)
            ready: list[tuple] = []
            while True:
                while waiting and (waiting[0][0] <= turn or not ready):
                    _, deadline, i, s = heapq.heappop(waiting)
                    heapq.heappush(ready, (deadline, i, s))
                _, i, s = heapq.heappop(ready)
                order.append(s)
                given[s], turn = given[s] + 1, turn + 1
                if given[s] == left[s]:
                    break
                heapq.heappush(waiting, (*window(s), i, s))
            ahead = {x: ahead[x] + rate[x] * turn - given[x] for x in left if x != s}
            left = {x: left[x] - given[x] for x in left if x != s}
    return order


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    blocks: int = BLOCKS,
) -> DataFrame:
    """Order all documents by ``turn, start`` so that sources mix by weight.

    ``turn`` numbers the blocks of the whole corpus, ``block`` those of a source
    and ``start`` is where a document starts in its source, in characters.  A
    document belongs to the block it starts in.  The blocks that a long document
    covers besides stay empty, so it shifts its own source by its length and no
    other.  Without ``weights`` a source weighs the square root of its size.  Every row stays, once.  A null source is one of its own;
    null and empty texts count one character.

    Returns ``docs`` with these columns, dealt out and sorted in that order, so
    written files keep it; columns with their names are replaced.
    """
    docs = without(docs, "turn", "block", "start")
    size = F.greatest(F.coalesce(F.char_length(text_col), F.lit(0)), F.lit(1)).cast("long")
    sources = docs.groupBy(F.col(source_col).cast("string").alias("s")).agg(F.sum(size).alias("n")).collect()
    sizes = {r["s"]: r["n"] for r in sources}
    step = max(1, -(-sum(sizes.values()) // blocks))
    order = schedule({s: -(-n // step) for s, n in sizes.items()}, {s: n**SMOOTHING for s, n in sizes.items()} if weights is None else weights)
    seen: dict[str | None, int] = {}
    turns = []
    for turn, s in enumerate(order):
        turns.append((s, seen.get(s, 0), turn))
        seen[s] = turns[-1][1] + 1
    plan = docs.sparkSession.createDataFrame(turns, T.StructType.fromDDL("_source string, _block long, turn long"))
    # The user's columns get other names on the way, so that none can clash with those added here.
    renamed = {name.lower(): f"column{i}" for i, name in enumerate(docs.columns)}
    sized = docs.select("*", F.col(source_col).cast("string"), size).toDF(*renamed.values(), "_from", "_size")
    started = running_total(sized, "_from", [renamed[id_col.lower()], renamed[text_col.lower()]], F.col("_size"), "start").withColumn("block", F.floor(F.col("start") / step))
    placed = started.join(F.broadcast(plan), F.col("_from").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    restored = [F.col(own).alias(name) for own, name in zip(renamed.values(), docs.columns)]
    return placed.select(*restored, "turn", "block", "start").repartitionByRange("turn", "start").sortWithinPartitions("turn", "start")
