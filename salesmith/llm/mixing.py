"""Order documents so that sources follow target weights all along, not only in total.

Each source is cut into blocks of about equal bytes. A source of weight w gets
one time slot in every 1 / w: its block j is released at slot j / w and due at
(j + 1) / w. Filling each slot with the released block that is due first keeps
every source less than one block from its target at any time. Weights are whole
shares of a period, so one period's order serves for any length.

Sources too small for a whole share, of which there may be millions, take turns
in the slots of their total weight. When a block of theirs is due follows from
its source's own weight and a phase, which spreads sources of like weight evenly.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmith.llm.tables import source_table, staged

PERIOD = 10_000  # slots after which the order of sources repeats
BLOCK_BYTES = 50_000
NAMED = 1000  # sources with at least this part of all weight have slots of their own
SHARD_ROWS = 5_000  # documents of a source that one task numbers, about
FLATTEN = 0.7  # target weights are byte shares to this power
GOLDEN = 0.6180339887498949  # multiples of it spread evenly between whole numbers


def whole_shares(weights: dict[str | None, float], period: int = PERIOD) -> dict[str | None, int]:
    """Slots of each source in a period: at least one, in proportion to the weights, period in total."""
    if len(weights) > period or any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive, and not more than the slots of a period")
    free, total = period - len(weights), sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    above = sum(max(0.0, x - 1) for x in exact.values()) or 1.0
    wanted = {s: max(0.0, x - 1) * free / above for s, x in exact.items()}
    slots = {s: int(x) for s, x in wanted.items()}
    for s in sorted(wanted, key=lambda s: (slots[s] - wanted[s], str(s)))[:free - sum(slots.values())]:
        slots[s] += 1
    return {s: n + 1 for s, n in slots.items()}


def period_order(slots: dict[str | None, int]) -> list[str | None]:
    """The source of each slot of a period: among released blocks, the one that is due first."""
    period = sum(slots.values())
    names = sorted(slots, key=str)
    releases = [(0, i, 0) for i in range(len(names))]  # slot, source, block
    ready: list[tuple[int, int, int]] = []
    order = []
    for now in range(period):
        while releases and releases[0][0] <= now:
            _, i, block = heapq.heappop(releases)
            heapq.heappush(ready, (-(-(block + 1) * period // slots[names[i]]), i, block))
        _, i, block = heapq.heappop(ready)
        order.append(names[i])
        if block + 1 < slots[names[i]]:
            heapq.heappush(releases, ((block + 1) * period // slots[names[i]], i, block + 1))
    return order


def flattened_weights(docs: DataFrame, size: Column | None = None, power: float = FLATTEN) -> DataFrame:
    """source, weight: target weights that lift small sources, each source's bytes to a power."""
    return docs.groupBy("source").agg(F.pow(F.sum(_size(size)).cast("double"), F.lit(power)).alias("weight"))


def _size(size: Column | None) -> Column:
    return F.coalesce(F.octet_length("text") if size is None else size, F.lit(0)).cast("long") + 1


def _name() -> Column:
    return F.when(F.col("source").isNull(), "null").otherwise(F.concat(F.lit("="), F.col("source")))


def _turns(sources: DataFrame, block_bytes: int) -> tuple[DataFrame, DataFrame]:
    """How each source takes its turns, and the slot of every turn in a period.

    Sources are mix_source, bytes, weight. Added are the name whose slots they
    use, the turns it has in a period, the bytes of a block, and the turns from
    one block to the next and before the first.
    """
    total, wrong, n = sources.agg(F.sum("weight"), F.count_if(~(F.col("weight") > 0) | F.isnan("weight")), F.count("*")).first()
    if wrong:
        raise ValueError("weights must be positive")
    large = F.col("weight") >= (total or 0.0) / NAMED
    named = {r["mix_source"]: r["weight"] for r in sources.where(large).collect()}
    small = sources.where(~large).agg(F.sum("weight")).first()[0]
    slots = whole_shares(named | ({"small": small} if small else {})) if n else {}
    seen: dict[str, int] = {}
    table = []
    for slot, name in enumerate(period_order(slots)):
        table.append((name, seen.get(name, 0), slot))
        seen[name] = seen.get(name, 0) + 1
    order = sources.sparkSession.createDataFrame(table, "slots_of string, turn long, slot_in_period long")
    turns = sources.sparkSession.createDataFrame(list(slots.items()), "slots_of string, turns long")

    alike = Window.partitionBy(F.pmod(F.xxhash64("mix_source"), F.lit(-(-n // SHARD_ROWS) or 1))).orderBy("weight", "mix_source")
    # a small source's blocks are equal parts of it, so that a source of less than a block does not wait for a whole one's turn
    part = F.col("bytes") / F.ceil(F.col("bytes") / block_bytes)
    own = sources.where(large).select("mix_source", F.col("mix_source").alias("slots_of"), F.lit(float(block_bytes)).alias("part"), F.lit(1.0).alias("every"), F.lit(0.0).alias("phase"))
    shared = sources.where(~large).select(
        "mix_source", F.lit("small").alias("slots_of"), part.alias("part"), (part / block_bytes * (small or 0.0) / F.col("weight")).alias("every"),
        (F.row_number().over(alike) * GOLDEN % 1).alias("phase"))
    return own.union(shared).join(F.broadcast(turns), "slots_of"), order


def mix_sources(
    docs: DataFrame, weights: DataFrame | dict[str | None, float], rest: float | None = None, size: Column | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """docs with slot, place_in_slot: sorted by both, every stretch follows the target weights.

    Every row is placed once. While all sources last, each is less than one
    block (and its last document's overhang) from its target; when a source is
    used up, the others go on in their proportions. Small sources can meet in a
    slot or leave one empty, but fill their slots on average. weights has one
    row (source, weight) for each source, or is a dictionary; each source
    without a weight gets the weight `rest`, by default the smallest one given.
    A null source is a source like others, and a null text takes one byte. The
    order within a source is a fixed shuffle. size is a row's bytes, by default
    its text's. Columns named slot or place_in_slot are replaced.
    """
    docs = docs.drop("slot", "place_in_slot")
    if isinstance(weights, dict):
        weights = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
    if rest is None:
        rest = weights.agg(F.min("weight")).first()[0] or 1.0

    shards = max(1, -(-docs.count() // SHARD_ROWS))
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", _name().alias("mix_source"), F.xxhash64("doc_id", F.lit("mix")).alias("mix_key"), _size(size).alias("mix_bytes")
    ).withColumn("mix_shard", F.pmod("mix_key", F.lit(shards)))
    shard = staged(rows.groupBy("mix_source", "mix_shard").agg(F.sum("mix_bytes").alias("bytes")), "shards")
    sources = staged(
        shard.groupBy("mix_source").agg(F.sum("bytes").alias("bytes")).join(weights.select(_name().alias("mix_source"), "weight"), "mix_source", "left")
        .withColumn("weight", F.coalesce("weight", F.lit(float(rest)))), "sources")
    turns, order = _turns(sources, block_bytes)
    before = Window.partitionBy("mix_source").orderBy("mix_shard").rowsBetween(Window.unboundedPreceding, -1)
    shard = shard.select("mix_source", "mix_shard", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before")).join(turns, "mix_source")
    inside = Window.partitionBy("mix_source", "mix_shard").orderBy("mix_key", "doc_id", "mix_bytes").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("byte", F.coalesce(F.sum("mix_bytes").over(inside), F.lit(0)))
        .join(shard, ["mix_source", "mix_shard"])
        .withColumn("byte", F.col("byte") + F.col("bytes_before"))
        .withColumn("block", F.floor((F.floor(F.col("byte") / F.col("part")) + F.col("phase")) * F.col("every")))
        .withColumn("turn", F.col("block") % F.col("turns"))
        .join(F.broadcast(order), ["slots_of", "turn"])
    )
    return placed.select(
        "row.*",
        (F.floor(F.col("block") / F.col("turns")) * PERIOD + F.col("slot_in_period")).alias("slot"),
        F.floor(F.col("byte") % F.col("part")).alias("place_in_slot"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mixture that lifts small sources."""
    docs = source_table(spark, tables_dir, "documents").select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    return mix_sources(docs, flattened_weights(docs, F.col("n_bytes")), size=F.col("n_bytes"))
