"""Remove long passages that were already seen, keeping the first occurrence.

Every window of `width` words that also begins earlier (in a document with a
smaller id, or earlier in the same one) is removed. Windows are grouped by the
high-level symbols of recompression.py, so that a document sends one row for
about six words instead of one for each:

1. Stretches of windows with the same symbol and the same words are repeats of
   the first such stretch.
2. First stretches whose symbol also occurs with other words may share single
   windows; only those are compared window by window.
3. Each document cuts the words that its repeated windows cover.

Symbols that a sample shows to be very frequent are dealt out over several
tasks; the sample decides where rows go, never what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmith.llm.recompression import RUN, anchored_stretches
from salesmith.llm.tables import source_table, staged, with_row_key
from salesmith.llm.words import Words, mix, shingles, slices

WIDTH = 20
FREQUENT = 1000  # the most frequent symbols of the sample, each dealt out over SPREAD tasks
SPREAD = 64
SAMPLE = 64  # one document in so many is looked at for frequent symbols


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words with a separator before each text, all window fingerprints, where whole windows begin, and each word's place."""
    place = np.arange(len(words.code)) + words.text + 1
    code = mix(np.arange(len(words.code) + len(words.counts) + 1, dtype=np.uint64) + RUN)
    code[place] = words.code
    left = words.firsts[words.text + 1] - np.arange(len(words.code))  # words from here to the end of the text
    return code, shingles(code, width), place[left >= width], place


def _stretches(width: int, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, _, words in slices(batch.column(1)):
                code, windows, at, place = _windows(words, width)
                name, content, begin, end = anchored_stretches(code, windows[at] if len(at) else at, at, width)
                word = np.searchsorted(place, at[begin])
                text = words.text[word]
                key = keys[first + text]
                hot = np.isin(name, frequent)
                spread = np.where(hot, 1 + (mix(key.astype(np.uint64)) % np.uint64(SPREAD)).astype(np.int32), 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(name.view(np.int64)), pa.array(spread.astype(np.int32)), pa.array(content.view(np.int64)),
                    pa.array(key), pa.array((word - words.firsts[text]).astype(np.int32)), pa.array((end - begin).astype(np.int32)),
                ], names=["name", "spread", "content", "row_key", "start", "windows"])

    return run


def _single_windows(width: int):
    """The windows of the listed stretches, one row each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for first, end, words in slices(batch.column("text")):
                text, start, count = _spans(batch.column("spans").slice(first, end - first))
                _, windows, _, place = _windows(words, width)
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                text, start = np.repeat(text, count), np.repeat(start, count) + step
                yield pa.RecordBatch.from_arrays([
                    pa.array(windows[place[words.firsts[text] + start]].view(np.int64)),
                    pa.array(keys[first + text]), pa.array(start.astype(np.int32)),
                ], names=["content", "row_key", "start"])

    return run


def _spans(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and windows of every listed span."""
    counts = np.array(lists.value_lengths().fill_null(0))
    flat = lists.flatten()
    return np.repeat(np.arange(len(lists)), counts), flat.field(0).to_numpy().astype(np.int64), flat.field(1).to_numpy().astype(np.int64)


def _cut(width: int, separator: str | None, n_columns: int):
    """The n_columns of each document with its text cut, its words and how many were removed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, words in slices(batch.column("text")):
                part = batch.slice(first, end - first)
                text, start, count = _spans(part.column("spans"))
                edges = np.zeros(len(words.code) + 1, np.int64)
                np.add.at(edges, words.firsts[text] + start, 1)
                np.add.at(edges, words.firsts[text] + start + count + width - 1, -1)
                keep = np.cumsum(edges[:-1]) == 0
                removed = np.bincount(words.text[~keep], minlength=end - first)
                kept = pc.if_else(part.column("text").is_valid(), _kept_text(words, keep, separator), pa.scalar(None, pa.string()))
                columns = {name: part.column(name) for name in part.schema.names[:n_columns]} | {
                    "text": kept, "n_words": pa.array(words.counts.astype(np.int64)), "n_removed": pa.array(removed.astype(np.int64))}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _kept_text(words: Words, keep: np.ndarray, separator: str | None) -> pa.Array:
    """The kept words of each text, joined by the separator or followed by the white space they had."""
    text, begin = words.text[keep], words.begin[keep]
    last = np.append(text[1:] != text[:-1], True)[:len(text)]
    if separator is None:
        follow = np.minimum(np.append(words.begin[1:], len(words.data)), words.offsets[words.text + 1])[keep]
    else:
        follow = words.end[keep] + ~last
    length = follow - begin
    stop = np.cumsum(length)
    total = int(stop[-1]) if len(stop) else 0
    source = np.arange(total) + np.repeat(begin - (stop - length), length)
    data = words.data[np.minimum(source, max(len(words.data) - 1, 0))] if total else np.zeros(0, np.uint8)
    if separator is not None:
        data[stop[~last] - 1] = ord(separator)
    size = np.bincount(text, length, len(words.counts)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def _frequent_symbols(texts: DataFrame, width: int) -> np.ndarray:
    sample = texts.where(F.pmod(F.xxhash64("row_key"), F.lit(SAMPLE)) == 0)
    names = sample.mapInArrow(_stretches(width, np.zeros(0, np.uint64)), _STRETCH)
    top = names.groupBy("name").count().where("count >= 20").orderBy(F.desc("count"), "name").limit(FREQUENT)
    return np.array([r["name"] for r in top.collect()], np.int64).view(np.uint64)


_STRETCH = "name long, spread int, content long, row_key long, start int, windows int"


def remove_repeats(docs: DataFrame, width: int = WIDTH, separator: str | None = None) -> DataFrame:
    """docs with each text cut to what was not seen before, and the counts n_words and n_removed.

    separator None keeps the white space that followed each kept word; one
    ASCII character joins the kept words by it instead. A null text has no
    words and stays null; texts under `width` words stay whole. Rows that
    repeat a doc_id count as documents of their own, ordered by text. Other
    columns pass through; columns already named n_words or n_removed are
    replaced.
    """
    docs = docs.drop("n_words", "n_removed", "row_key", "spans")
    keyed = with_row_key(docs, "doc_id", "text")
    texts = keyed.select("row_key", "text")
    stretches = texts.mapInArrow(_stretches(width, _frequent_symbols(texts, width)), _STRETCH)
    group = Window.partitionBy("name", "spread")
    seen = staged(
        stretches.select(
            "*",
            F.coalesce(F.lag("content").over(group.orderBy("content", "row_key", "start")) == F.col("content"), F.lit(False)).alias("repeat"),
            (F.min("content").over(group) != F.max("content").over(group)).alias("mixed"),
        )
        .where("repeat or mixed or spread > 0")
        .withColumn("dealt", F.expr("spread > 0 and not repeat"))
        .selectExpr("if(dealt, name, null) name", "if(dealt, content, null) content", "row_key", "start", "windows", "repeat", "dealt"),
        "stretches",
    )
    # each task that a frequent symbol was dealt to has kept its own first stretch; only one of those is the first
    among_firsts = Window.partitionBy("name", "content").orderBy("row_key", "start")
    judged = seen.where("not dealt").select("row_key", "start", "windows", "repeat").union(
        seen.where("dealt").select("row_key", "start", "windows", (F.row_number().over(among_firsts) > 1).alias("repeat")))

    def by_text(spans: DataFrame) -> DataFrame:
        return spans.groupBy("row_key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))

    open_windows = keyed.join(by_text(judged.where("not repeat")), "row_key").select(*docs.columns, "row_key", "spans").mapInArrow(
        _single_windows(width), "content long, row_key long, start int")
    firsts = open_windows.groupBy("content").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "start")).alias("first")).where("n > 1")
    again = open_windows.join(firsts, "content").where(F.struct("row_key", "start") != F.col("first"))
    spans = by_text(judged.where("repeat").select("row_key", "start", "windows").union(again.select("row_key", "start", F.lit(1))))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return keyed.join(spans, "row_key", "left").select(*docs.columns, "row_key", "spans").mapInArrow(
        _cut(width, separator, len(docs.columns)), schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and removed words of every document, and the SHA-256 of what is kept, joined by one space."""
    docs = source_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, separator=" ").select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
