"""Show how text filters interact: what each one removes in every possible order.

Every filter stores a table of the ids that fail it. Left-semi joins with these
tables find the documents that fail a filter, left-anti joins those that pass,
which sorts documents into classes that fail exactly the same filters. A prefix
of an order treats all documents of a class alike, so survivors, removals and
losses of every prefix follow from the classes' sizes, and no order needs
another pass over the documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.llm.tables import source_table, staged, with_row_key

WHITE = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails: A too short, B repetitive, C too many capitals, D with markup signs."""
    words = F.filter(F.split(text, WHITE), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failing_ids(docs: DataFrame, fails: Mapping[str, Column], copies: str) -> dict[str, DataFrame]:
    """A table of row keys for every filter, and one under the name `copies` for texts that a smaller doc_id holds too."""
    read = staged(docs.select("row_key", "doc_id", F.sha2("text", 256).alias("digest"), *[c.alias(f"fails_{n}") for n, c in fails.items()]), "filters")
    firsts = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # joined by digest and id together, since a digest alone may belong to a large share of all rows
    repeated = read.where("doc_id is not null").join(firsts, ["digest", "doc_id"], "left_anti")
    tables = {name: read.where(F.col(f"fails_{name}")) for name in fails} | {copies: repeated}
    return {name: staged(table.select("row_key"), f"failing_{name}") for name, table in tables.items()}


def failure_classes(rows: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """rows with `failed`: bit i is set if the row's key is in the i-th table."""
    rows = rows.withColumn("failed", F.lit(0))
    for bit, ids in enumerate(failing.values()):
        caught = rows.join(ids, "row_key", "left_semi").withColumn("failed", F.col("failed") + (1 << bit))
        rows = staged(caught.union(rows.join(ids, "row_key", "left_anti")), "classes")
    return rows


def _steps(spark: SparkSession, names: list[str]) -> DataFrame:
    """Every order's steps: the filters before as a set of bits, and the filter applied."""
    rows = [
        ("".join(names[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
        for order in permutations(range(len(names))) for step in range(len(names))
    ]
    return spark.createDataFrame(rows, "filter_order string, step int, before int, filter int")


def _effects(spark: SparkSession, n: int) -> DataFrame:
    """What each filter, after each set of others, does to a document of each class."""
    rows = []
    for failed in range(1 << n):
        # a document is removed by the first filter of the order that it fails, equally often by each of them
        share = factorial(n) // max(failed.bit_count(), 1)
        for i in range(n):
            fails = failed >> i & 1
            for before in range(1 << n):
                if not before >> i & 1:
                    gone = int(failed & before != 0)
                    rows.append((failed, before, i, int(not fails and not gone), fails * (1 - gone), fails * gone, int(failed == 1 << i), fails * share))
    return spark.createDataFrame(rows, "failed int, before int, filter int, keeps int, removes int, repeats int, alone int, share int")


def audit_filters(docs: DataFrame, labels: DataFrame, fails: Mapping[str, Column], copies: str = "E") -> DataFrame:
    """One row per part, order of the filters and step, with counts of the part's documents.

    part is the source, the empty text where it is null. fails says for each
    one-letter filter when a document fails it; null is a pass. The filter
    named by copies fails texts that a document with a smaller id also holds.
    kept and removed count documents after and at the step, redundant those that
    fail its filter but were removed before, unique_fails those that fail no
    other filter. good_lost and toxic_lost count removed documents labelled
    quality 1 and toxic 1, and shapley adds up the filter's removals in all orders.

    Null texts are empty texts. Rows that repeat a doc_id are documents of their
    own, but not copies of each other; a null doc_id is neither smaller nor larger
    than others. Of repeated labels the highest counts. No documents give no
    rows; other columns are ignored.
    """
    spark, names = docs.sparkSession, [*fails, copies]
    docs = with_row_key(docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")), "doc_id", "text")
    failing = failing_ids(docs, fails, copies)
    known = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("int").alias(c) for c in ("quality", "toxic")])
    rows = docs.select("row_key", "doc_id", F.coalesce("source", F.lit("")).alias("part")).join(known, "doc_id", "left").drop("doc_id")
    classes = failure_classes(staged(rows, "parts"), failing).groupBy("part", "failed").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quality", "toxic")])

    n, good, toxic = F.col("n"), F.col("quality"), F.col("toxic")
    counted = zip(COUNTS, [("keeps", n), ("removes", n), ("repeats", n), ("alone", n), ("removes", good), ("removes", toxic), ("share", n)])
    # both tables are fixed: their size depends on the number of filters alone
    effects = classes.join(F.broadcast(_effects(spark, len(names))), "failed").groupBy("part", "before", "filter").agg(
        *[F.sum(F.col(effect) * size).alias(name) for name, (effect, size) in counted])
    return effects.join(F.broadcast(_steps(spark, names)), ["before", "filter"]).select("part", "filter_order", "step", *COUNTS)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters on all documents, in all 120 orders."""
    return audit_filters(
        source_table(spark, tables_dir, "documents"), source_table(spark, tables_dir, "labels"), text_filters(F.col("text")))


DOCUMENT_FILTER_AUDIT_SQL = r"""WITH w AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), f AS (
  SELECT w.doc_id, part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
         [len(words) < 50,
          100 * len(list_distinct(words)) < 65 * len(words),
          100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 5 * length(t),
          regexp_matches(t, '[#$%&*|]'),
          w.doc_id > min(w.doc_id) OVER (PARTITION BY t)] AS fails
  FROM w LEFT JOIN labels l ON w.doc_id = l.doc_id
), letters AS (SELECT unnest(range(1, 6)) AS i), orders AS (
  SELECT [a.i, b.i, c.i, d.i, e.i] AS o
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5
), groups AS (SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM f GROUP BY ALL),
steps AS (
  SELECT part, o, s.i AS step, o[s.i] AS f, fails[o[s.i]] AS hit,
         len(list_filter(o[1:s.i - 1], lambda x: fails[x])) > 0 AS gone, len(list_filter(fails, lambda x: x)) = 1 AS alone, n, good, toxic
  FROM groups, orders, letters s
), counts AS (
  SELECT part, array_to_string(list_transform(o, lambda x: chr(64 + CAST(x AS INT))), '') AS filter_order, CAST(step AS INT) AS step, any_value(f) AS f,
         coalesce(sum(n) FILTER (NOT hit AND NOT gone), 0) AS kept, coalesce(sum(n) FILTER (hit AND NOT gone), 0) AS removed,
         coalesce(sum(n) FILTER (hit AND gone), 0) AS redundant, coalesce(sum(n) FILTER (hit AND alone), 0) AS unique_fails,
         coalesce(sum(good) FILTER (hit AND NOT gone), 0) AS good_lost, coalesce(sum(toxic) FILTER (hit AND NOT gone), 0) AS toxic_lost
  FROM steps GROUP BY part, o, step
)
SELECT part, filter_order, step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed, CAST(redundant AS BIGINT) AS redundant,
       CAST(unique_fails AS BIGINT) AS unique_fails, CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, f) AS BIGINT) AS shapley
FROM counts"""
