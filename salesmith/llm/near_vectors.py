"""Link embeddings whose cosine is 0.9 or more, by a forest of random-projection trees.

Each tree halves the vectors again and again at the median of a random
projection; vectors near a median go to both sides, so that close ones seldom
part. Vectors of a leaf are compared, and close ones joined to groups. Inside a
group, where every link lies, all links are then counted. The medians of the
upper levels come from a bounded sample. Where leaves need more levels than it
can tell, Spark takes the further medians from all vectors of each leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.llm.near_copies import connected, in_blocks, whole_groups
from salesmith.llm.tables import connected_groups, source_table, staged, with_row_key

COSINE = 0.9
TREES = 5
LEAF = 900  # vectors of a leaf, at most about
SPILL = 0.1  # share of a node's vectors on either side of its median that go to both children
SAMPLE = 20_000  # vectors that the medians of the upper levels are taken from


class Tree:
    """One direction for each level, and for each node of the upper `depth` levels the bounds of its two overlapping halves."""

    def __init__(self, sample: np.ndarray, depth: int, further: int, seed: int):
        self.directions = np.random.Generator(np.random.PCG64(seed)).standard_normal((sample.shape[1], depth + further))
        self.bounds: list[np.ndarray] = []
        place = sample @ self.directions
        members = [np.arange(len(sample))]
        for level in range(depth):
            halves, bounds = [], np.zeros((len(members), 2))
            for node, rows in enumerate(members):
                own = place[rows, level]
                low, high = np.quantile(own, [0.5 - SPILL, 0.5 + SPILL]) if len(rows) else (0.0, 0.0)
                bounds[node] = low, high
                halves += [rows[own <= high], rows[own >= low]]
            self.bounds.append(bounds)
            members = halves

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row, node and places on the further levels' directions, for every upper node that a row of vectors reaches."""
        place = vectors @ self.directions
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for level, bounds in enumerate(self.bounds):
            own = place[row, level]
            left, right = own <= bounds[node, 1], own >= bounds[node, 0]
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return row, node, place[row, len(self.bounds):]


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of length one, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _route(trees: list[Tree]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, entry = unit_vectors(batch.column(1)), batch.column(0).to_numpy()
            for number, tree in enumerate(trees):
                row, leaf, places = tree.leaves(vectors)
                begins = np.arange(len(row) + 1, dtype=np.int32) * places.shape[1]
                places = pa.ListArray.from_arrays(pa.array(begins), pa.array(places.astype(np.float32).ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(leaf * len(trees) + number), pa.array(entry[row]), places], names=["leaf", "entry", "places"])

    return run


def _halved(leaves: DataFrame) -> DataFrame:
    """Every leaf cut into two overlapping halves along the first of its rows' places, which is used up."""
    place = F.element_at("places", 1)
    bounds = leaves.groupBy("leaf").agg(F.percentile_approx(place, [0.5 - SPILL, 0.5 + SPILL], 1000).alias("bounds"))
    halves = F.array(F.when(place <= F.col("bounds")[1], 2 * F.col("leaf")), F.when(place >= F.col("bounds")[0], 2 * F.col("leaf") + 1))
    return leaves.join(bounds, "leaf").select(
        F.explode(F.array_compact(halves)).alias("leaf"), "entry", F.slice("places", F.lit(2), F.size("places")).alias("places"))


def _close_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Each group's rows and which of them are close; two blocks are compared only with each other."""
    for table, begins in whole_groups(batches, 3):
        for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), table.num_rows]):
            part = table.slice(begin, end - begin)
            vectors = unit_vectors(part.column("vector").combine_chunks())
            close = vectors @ vectors.T >= COSINE
            np.fill_diagonal(close, False)
            if part.column("low")[0] != part.column("high")[0]:
                side = part.column("side").to_numpy()
                close &= side[:, None] != side[None, :]
            yield part, close


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, close in _close_rows(batches):
        entry, top = part.column("entry").to_numpy(), connected(close)
        linked = top != np.arange(len(top))
        yield pa.RecordBatch.from_arrays([pa.array(entry[linked]), pa.array(entry[top[linked]])], names=["a", "b"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, close in _close_rows(batches):
        links = close @ part.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(part.column("entry").to_numpy()), pa.array(links.astype(np.int64))], names=["entry", "links"])


def _compare(groups: DataFrame, group: str, entries: DataFrame, work, schema: str) -> DataFrame:
    meeting = in_blocks(groups, group).join(entries, "entry").select(group, "low", "high", "side", "entry", "copies", "vector")
    return meeting.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", "entry").mapInArrow(work, schema)


def _links_and_groups(same: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entry, links) and (near, entry) of entries whose vectors have one size."""
    n = same.count()
    sample = same.orderBy(F.xxhash64("entry")).limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    # leaves hold LEAF vectors; the sample serves while a node has a few of its vectors, so that medians mean something
    shrink = -np.log(0.5 + SPILL)
    levels = int(np.ceil(np.log(max(n / LEAF, 1)) / shrink))
    depth = min(levels, int(np.log(max(len(sample) / 16, 1)) / shrink))
    trees = [Tree(unit_vectors(sample), depth, levels - depth, seed) for seed in range(TREES if levels else 1)]
    routed = staged(same.select("entry", "vector").mapInArrow(_route(trees), "leaf long, entry long, places array<float>"), "leaves")
    for _ in range(levels - depth):
        routed = staged(_halved(routed), "leaves")
    routed = routed.select("leaf", "entry")
    near = connected_groups(_compare(routed, "leaf", same, _joined, "a long, b long"))
    near = near.select(F.col("group").alias("near"), F.col("node").alias("entry"))
    return _compare(near, "near", same, _counted, "entry long, links long"), near


def near_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id (the smallest vec_id reachable by links) and kept, for every vector.

    Null, empty and zero vectors, and those with null or non-finite components,
    link with nothing. Equal vectors are compared once and counted as often as
    they occur. Only vectors of the same size are compared. Rows that repeat a
    vec_id are vectors of their own, and the first row of a component is kept.
    Other columns are ignored.
    """
    keyed = with_row_key(vectors.select("vec_id", F.col("embedding").alias("vector")), "vec_id", "vector")
    fit = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    usable = keyed.where(F.coalesce(fit, F.lit(False)))
    entries = staged(usable.groupBy("vector").agg(F.min("row_key").alias("entry"), F.count("*").alias("copies")), "vectors")
    sizes = [r[0] for r in entries.select(F.size("vector")).distinct().collect()]
    if sizes:
        links, near = (reduce(DataFrame.union, x) for x in zip(*[_links_and_groups(entries.where(F.size("vector") == n)) for n in sizes]))
        found = entries.join(links.groupBy("entry").agg(F.sum("links").alias("links")), "entry", "left").join(near, "entry", "left")
    else:
        found = entries.withColumn("links", F.lit(None).cast("long")).withColumn("near", F.lit(None).cast("long"))
    leaders = keyed.select(F.col("row_key").alias("leader"), F.col("vec_id").alias("component_id"))
    linked = (
        usable.join(found, "vector")
        .select("row_key", F.coalesce("near", "entry").alias("leader"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
        .join(leaders, "leader")
    )
    return keyed.join(linked, "row_key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("leader").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("row_key") == F.col("leader"), F.lit(True)).alias("kept"),
    )


def near_vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of close ones and its component."""
    return near_vectors(source_table(spark, tables_dir, "embeddings"))
