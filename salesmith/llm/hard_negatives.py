"""Find hard negatives for contrastive training with Fagin's threshold algorithm.

Candidates are dealt to blocks, and a block keeps one list of its rows for each
dimension, sorted by value. An anchor reads all lists at once, from the end where
its own component makes scores largest, and scores every row it meets. What it
hasn't met can't score above the threshold, the sum of its components times the
values it has read down to. It stops once the threshold lies strictly below the
last score it needs, so that rows with equal scores are all seen.

This runs twice: once over rows of the anchor's own label for its positives, and
once over all rows for negatives in a window below each positive's score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmith.llm.tables import staged, with_row_key

BLOCK = 8_000  # candidates that are sorted together
ANCHORS = 20_000  # anchors that visit a block together
FIRST_READ = 16  # entries first read from each list; every further read doubles them


class SortedLists:
    """The rows of a block of vectors, sorted by each dimension's value, largest first."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows = np.argsort(-vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors.T, self.rows, 1)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest, highest score): the k best allowed rows in it and their scores, smallest row first among ties."""
        n = len(self.vectors)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        scores, seen = np.zeros(n, np.int64), np.zeros(n, bool)
        read, to = 0, FIRST_READ if len(up) + len(down) else n
        while True:
            to = min(to, n)
            met = np.zeros(n, bool)
            met[self.rows[up, read:to]] = True
            met[self.rows[down, n - to:n - read]] = True
            if to == n:
                met[:] = True
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.vectors[new] @ anchor
            seen |= met
            threshold = anchor[up] @ self.values[up, to - 1] + anchor[down] @ self.values[down, n - to]
            found = [np.flatnonzero(seen & allowed & (scores >= low) & (scores <= high)) for low, high in windows]
            if to == n or all(
                threshold < low or (len(rows) >= k and threshold < np.partition(scores[rows], -k)[-k])
                for (low, _), rows in zip(windows, found)
            ):
                first = [rows[np.lexsort((rows, -scores[rows]))[:k]] for rows in found]
                return [(rows, scores[rows]) for rows in first]
            read, to = to, 2 * to


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _search(k: int, positives: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search one block for a group of anchors: positives of their label, or negatives in their windows."""

    def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if block.num_rows and anchors.num_rows:
            block = block.sort_by("row_key")
            keys, ids, labels = (block.column(c).to_numpy() for c in ("row_key", "vec_id", "label"))
            lists = SortedLists(_matrix(block.column("vector")))
            vectors = _matrix(anchors.column("vector"))
            for anchor, key, label, wanted in zip(vectors, *(anchors.column(c).to_pylist() for c in ("row_key", "label", "windows"))):
                allowed = keys != key if positives else labels != label
                for w, (rows, scores) in zip(wanted, lists.best(anchor, allowed, [(w["low"], w["high"]) for w in wanted], k)):
                    out.append((np.full(len(rows), key), np.full(len(rows), w["of"]), keys[rows], ids[rows], scores))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
        # an id may be missing, which numpy shows as a floating-point number
        return pa.table([pa.array(c, pa.int64(), from_pandas=True) for c in columns], names=["anchor_key", "of", "row_key", "vec_id", "score"])

    return run


def _best_rows(rows: DataFrame, anchors: DataFrame, n: int, k: int, positives: bool) -> DataFrame:
    """The k best rows for each anchor and window, with their rank; n rows at most share a block's other keys."""
    same = ["size", "label"] if positives else ["size"]
    shards, packs = max(1, -(-n // BLOCK)), max(1, -(-anchors.count() // ANCHORS))
    # every group of anchors meets every shard once
    blocks = rows.withColumn("shard", F.pmod(F.xxhash64("row_key"), F.lit(shards))).withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
    visits = anchors.withColumn("pack", F.pmod(F.xxhash64("row_key"), F.lit(packs)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    keys = [*same, "shard", "pack"]
    found = blocks.groupBy(keys).cogroup(visits.groupBy(keys)).applyInArrow(
        _search(k, positives), "anchor_key long, of long, row_key long, vec_id long, score long")
    order = Window.partitionBy("anchor_key", "of").orderBy(F.desc("score"), "row_key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for the rows that is_anchor picks.

    Components are multiplied by scale and rounded down, and a score is the
    integer inner product with the anchor. An anchor's positives are its best
    other rows of the same label. Each gets the best rows of other labels that
    score between window[0] and window[1] percent of its own score, so a
    positive that scores below 0 gets none. Smaller vec_ids come first among ties.

    Rows with a null label or vector, or a null or non-finite component, take no
    part. Only vectors of the same size are compared. Rows that repeat a vec_id
    are rows of their own. Scores are exact while they fit 64 bits. Other
    columns are ignored.
    """
    keyed = with_row_key(vectors.select("vec_id", "embedding", "label", is_anchor.alias("is_anchor")), "vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = staged(keyed.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "row_key", "vec_id", "label", "is_anchor", F.size("embedding").alias("size"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")), "vectors")
    largest = rows.groupBy("size", "label").count().agg(F.max("count"), F.sum("count")).first()
    in_label, in_all = largest[0] or 0, largest[1] or 0

    anchors = staged(rows.where("is_anchor").select("row_key", "vec_id", "label", "size", "vector"), "anchors")
    rows = rows.drop("is_anchor")
    every_score = F.expr("array(named_struct('of', 0L, 'low', -9223372036854775808L, 'high', 9223372036854775807L))")
    near = staged(_best_rows(rows, anchors.withColumn("windows", every_score), in_label, positives, True), "positives")

    low, high = F.ceil(F.col("score") * window[0] / 100), F.floor(F.col("score") * window[1] / 100)
    windows = near.groupBy(F.col("anchor_key").alias("row_key")).agg(F.collect_list(F.struct(F.col("row_key").alias("of"), low.alias("low"), high.alias("high"))).alias("windows"))
    hard = _best_rows(rows, anchors.join(windows, "row_key"), in_all, negatives, False)
    near = near.select("anchor_key", F.col("row_key").alias("of"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    ids = anchors.select(F.col("row_key").alias("anchor_key"), F.col("vec_id").alias("anchor_id"))
    return hard.join(near, ["anchor_key", "of"]).join(ids, "anchor_key").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
