"""The filter audit against SQL and against removing documents one filter at a time."""

from itertools import permutations

import duckdb
from compare import assert_same_rows

from salesmith.llm.filter_audit import DOCUMENT_FILTER_AUDIT_SQL, audit_filters, document_filter_audit, text_filters
from pyspark.sql import functions as F

# Texts made up for the test: short, repetitive, in capitals, with signs, repeated, empty and null.
LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [LONG, LONG, LONG + " #", "a " * 60, "A " * 60 + "&", "", None, "", LONG.upper(), "x\x0by\tz", LONG + " |", "É " * 60]


def test_every_order_equals_filtering_step_by_step(spark):
    docs = spark.createDataFrame([(i, t, [None, "b", "b"][i % 3], 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, failed long")
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 1), (1, 0, None), (8, None, 1), (99, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {0, 1}, {1, 8}
    got = {(r["part"], r["filter_order"], r["step"]): r for r in audit_filters(docs, labels, text_filters(F.col("text"))).collect()}

    texts = [t or "" for t in TEXTS]
    words = [[w for w in t.replace("\x0b", " ").replace("\t", " ").split(" ") if w] for t in texts]
    fails = {
        "A": {i for i, w in enumerate(words) if len(w) < 50},
        "B": {i for i, w in enumerate(words) if 100 * len(set(w)) < 65 * len(w)},
        "C": {i for i, t in enumerate(texts) if 100 * sum("A" <= c <= "Z" for c in t) > 5 * len(t)},
        "D": {i for i, t in enumerate(texts) if set(t) & set("#$%&*|")},
        "E": {i for i, t in enumerate(texts) if t in texts[:i]},
    }
    assert len(got) == 2 * 120 * 5
    for part, rows in (("", set(range(0, 12, 3))), ("b", set(range(12)) - set(range(0, 12, 3)))):
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = left & fails[name], left - fails[name]
                alone = rows & fails[name] - set().union(*(fails[o] for o in "ABCDE" if o != name))
                total[name] += len(gone)
                r = got[part, order, step]
                assert (r["kept"], r["removed"], r["redundant"]) == (len(left), len(gone), len(rows & fails[name] - gone))
                assert (r["unique_fails"], r["good_lost"], r["toxic_lost"]) == (len(alone), len(gone & good), len(gone & toxic))
        assert all(r["shapley"] == total[order[step - 1]] for (p, order, step), r in got.items() if p == part)


def test_sample_tables_match_sql(spark, odd_tables):
    views = duckdb.connect()
    for name in ("documents", "labels"):
        views.execute(f"CREATE VIEW {name} AS SELECT * FROM '{odd_tables}/{name}.parquet'")
    assert_same_rows(document_filter_audit(spark, odd_tables).toPandas(), views.sql(DOCUMENT_FILTER_AUDIT_SQL).df())


def test_repeated_ids_and_no_documents(spark):
    docs = spark.createDataFrame([(1, LONG), (1, LONG), (2, LONG), (None, LONG)], "doc_id long, text string").withColumn("source", F.lit("s"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    fails = text_filters(F.col("text"))
    first = audit_filters(docs, labels, fails).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"]) == (3, 1)
    assert audit_filters(docs.limit(0), labels, fails).count() == 0
