"""Join documents whose sets of five-word shingles overlap by 0.8 or more (Jaccard).

1. Documents with the same words in the same order form one entry; only entries
   are compared, and their copies are counted.
2. Entries that agree on a band of MinHash values meet. Their values are
   compared a few at a time, and a pair is dropped as soon as the posterior
   probability that its overlap reaches the threshold falls below a tolerance.
   Pairs that stay form loose groups.
3. Inside a loose group every pair is verified on the whole shingle sets.

Groups of any size are cut into blocks, and every two blocks meet in a task of
their own, so a task holds a bounded number of entries. Pairs are counted where
they are compared and never leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.llm.tables import connected_groups, source_table, staged, with_row_key
from salesmith.llm.words import Words, digest_groups, mix, shingles, slices

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 16, 4  # a pair at the threshold shares no band with probability 0.0002
STEP = 16  # MinHash values looked at before each decision
TOLERANCE = 1e-4  # posterior probability below which a pair is dropped
BLOCK = 1000  # entries of a group that one task compares with as many others
MULTIPLIERS = np.random.Generator(np.random.PCG64(9)).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_shingles(words: Words, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle's fingerprint and text, in text order. A shorter text is one shingle; an empty one has none."""
    codes = shingles(words.code, width)
    whole = (words.firsts[words.text + 1] - np.arange(len(words.code)))[:len(codes)] >= width
    codes, text = codes[whole], words.text[:len(whole)][whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        sizes = words.counts[short]
        inside = np.repeat(words.firsts[short], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.searchsorted(text, short)
        codes = np.insert(codes, at, digest_groups(words.code[inside], np.cumsum(sizes) - sizes))
        text = np.insert(text, at, short)
    return codes, text


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text with words: a fingerprint of all its words, its bands, and the last byte of each MinHash value."""
    for batch in batches:
        for first, _, words in slices(batch.column(1)):
            codes, text = text_shingles(words)
            filled = np.flatnonzero(words.counts)
            if not len(filled):
                continue
            begins = np.searchsorted(text, filled)
            lowest = np.stack([np.minimum.reduceat(codes * m, begins) for m in MULTIPLIERS], axis=1)
            bands = np.zeros((len(filled), BANDS), np.uint64)
            for r in range(ROWS):
                bands = mix(bands * MULTIPLIERS[0] + lowest[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64))
            values = np.ascontiguousarray((mix(lowest) & np.uint64(255)).astype(np.uint8))
            n = len(filled)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(first + filled)),
                pa.array(digest_groups(words.code, words.firsts[filled]).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)), pa.array(bands.ravel().view(np.int64))),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(BANDS * ROWS), n, [None, pa.py_buffer(values)]).cast(pa.binary()),
            ], names=["row_key", "content", "bands", "signature"])


def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the fewest matches at which a pair may still reach the threshold.

    With a uniform prior on the overlap j, m matches of n give a posterior in
    proportion to p^m (1 - p)^(n - m), where p = j + (1 - j) / 256 is the chance
    that the last bytes of two MinHash values agree.
    """
    overlap = (np.arange(20_000) + 0.5) / 20_000
    chance = overlap + (1 - overlap) / 256
    out = {}
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for m in range(n + 1):
            density = m * np.log(chance) + (n - m) * np.log1p(-chance)
            density = np.exp(density - density.max())
            if density[overlap >= threshold].sum() >= tolerance * density.sum():
                out[n] = m
                break
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups and where their groups begin; rows arrive sorted by their first n_keys long columns."""
    held: list[pa.RecordBatch] = []

    def out(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        keys = np.stack([table.column(k).to_numpy() for k in range(n_keys)])
        return table, np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        keys = np.stack([batch.column(k).to_numpy() for k in range(n_keys)])
        last = int(np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))[-1])
        if last == 0 and len(held) > 1 and all(held[-2].column(k)[-1] == batch.column(k)[0] for k in range(n_keys)):
            continue
        if last or len(held) > 1:
            yield out(pa.Table.from_batches([*held[:-1], batch.slice(0, last)]))
            held = [batch.slice(last)]
    if held:
        yield out(pa.Table.from_batches(held))


def find(parent: np.ndarray, i: int) -> int:
    """The root of i, shortening the way to it."""
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the pairs a, b; every root is its group's smallest index."""
    for x, y in zip(a.tolist(), b.tolist()):
        x, y = find(parent, x), find(parent, y)
        if x != y:
            parent[max(x, y)] = min(x, y)


def roots(parent: np.ndarray) -> np.ndarray:
    """The root of every index."""
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent


def _loose_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the entries of each bucket whose pairs were not dropped."""
    fewest = fewest_matches()
    for table, begins in whole_groups(batches, 3):
        entry, side = table.column("entry").to_numpy(), table.column("side").to_numpy()
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(entry), -1)
        size = np.diff(np.append(begins, len(entry)))
        end = np.repeat(begins + size, size)
        parent, at = np.arange(len(entry)), np.arange(len(entry))
        two_blocks = table.column("low").to_numpy() != table.column("high").to_numpy()
        for step in range(1, int(size.max())):
            at = at[at + step < end[at]]
            top = roots(parent)
            a = at[(top[at] != top[at + step]) & (~two_blocks[at] | (side[at] != side[at + step]))]
            for n, least in fewest.items():
                matches = (signature[a, :n] == signature[a + step, :n]).sum(1)
                a = a[matches >= least]
            join_roots(parent, a, a + step)
        top = roots(parent)
        linked = top != np.arange(len(entry))
        yield pa.RecordBatch.from_arrays([pa.array(entry[linked]), pa.array(entry[top[linked]])], names=["a", "b"])


def overlap_matrix(codes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Jaccard overlap of every two of n shingle sets, given as (shingle, owner) rows."""
    order = np.lexsort((owner, codes))
    codes, owner = codes[order], owner[order]
    fresh = np.concatenate([[True], (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])])[:len(codes)]
    codes, owner = codes[fresh], owner[fresh]
    sizes = np.bincount(owner, minlength=n).astype(np.float64)
    column = np.cumsum(np.concatenate([[0], codes[1:] != codes[:-1]]))[:len(codes)]
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    common = np.zeros((n, n))
    wide = max(256, 4_000_000 // n)
    place = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))[:len(column)]
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, wide):
        part = slice(*np.searchsorted(place, [low, low + wide]))
        has = np.zeros((n, min(wide, int(place[part][-1]) - low + 1)), np.float32)
        has[owner[part], place[part] - low] = 1
        common += has @ has.T
    return common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)


def connected(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row that it is connected to."""
    top = np.arange(len(near))
    while True:
        new = np.minimum(top, np.where(near, top, len(near)).min(1))
        new = new[new]
        if (new == top).all():
            return top
        top = new


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per entry of a loose group: how many documents it links to, and an entry it is connected to."""
    for table, begins in whole_groups(batches, 3):
        ends = np.append(begins[1:], table.num_rows)
        for begin, end in zip(begins.tolist(), ends.tolist()):
            if end - begin < 2:
                continue
            part = table.slice(begin, end - begin)
            n = end - begin
            found = [(first + text, codes) for first, _, words in slices(part.column("text").combine_chunks()) for codes, text in [text_shingles(words)]]
            near = overlap_matrix(np.concatenate([c for _, c in found]), np.concatenate([t for t, _ in found]), n) >= THRESHOLD
            side = part.column("side").to_numpy()
            if part.column("low")[0] != part.column("high")[0]:
                near &= side[:, None] != side[None, :]
            np.fill_diagonal(near, False)
            entry = part.column("entry").to_numpy()
            yield pa.RecordBatch.from_arrays([
                pa.array(entry), pa.array(entry[connected(near)]), pa.array((near @ part.column("copies").to_numpy()).astype(np.int64)),
            ], names=["a", "b", "links"])


def in_blocks(rows: DataFrame, group: str, size: int = BLOCK) -> DataFrame:
    """Deal each group's entries to blocks of about `size` and repeat them so that every two blocks meet.

    Adds low and high, the two blocks that meet, and side, the row's own block.
    Groups of one entry go.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / size).cast("long"))
    return (
        rows.join(sizes, group)
        .withColumn("side", F.pmod(F.xxhash64("entry"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.col(group), F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side",
                *[c for c in rows.columns if c != group])
    )


def near_copies(docs: DataFrame) -> DataFrame:
    """docs with class_id, the smallest doc_id it is connected to by links, and n_links, its number of links.

    A link joins two documents whose overlap is at least 0.8. Texts without
    words (also null ones) link with nothing; texts under five words are one
    shingle. Rows that repeat a doc_id are documents of their own; their class
    is led by the first one, and first_of_class is true for one row of each
    class. Other columns pass through; class_id, n_links and first_of_class are
    replaced where they exist.
    """
    docs = docs.drop("class_id", "n_links", "first_of_class", "row_key")
    keyed = with_row_key(docs, "doc_id", "text")
    sketches = staged(keyed.select("row_key", "text").mapInArrow(
        _sketch, "row_key long, content long, bands array<long>, signature binary"), "sketches")
    entries = staged(sketches.groupBy("content").agg(F.min("row_key").alias("entry"), F.count("*").alias("copies")), "entries")
    first = sketches.join(entries.select("entry"), F.col("row_key") == F.col("entry")).select("entry", "bands", "signature")
    buckets = in_blocks(first.select(F.explode("bands").alias("bucket"), "entry"), "bucket")
    meeting = buckets.join(first.select("entry", "signature"), "entry").select("bucket", "low", "high", "side", "entry", "signature")
    loose = connected_groups(
        meeting.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "entry").mapInArrow(_loose_links, "a long, b long"))
    groups = in_blocks(loose.select(F.col("group").alias("loose"), F.col("node").alias("entry")), "loose")
    texts = groups.join(entries, "entry").join(keyed.select(F.col("row_key").alias("entry"), "text"), "entry")
    verified = staged(
        texts.select("loose", "low", "high", "side", "entry", "copies", "text").repartition("loose", "low", "high")
        .sortWithinPartitions("loose", "low", "high", "entry").mapInArrow(_verified, "a long, b long, links long"), "verified")
    classes = connected_groups(verified.select("a", "b"))
    links = verified.groupBy(F.col("a").alias("entry")).agg(F.sum("links").alias("links"))
    leaders = keyed.select(F.col("row_key").alias("leader"), F.col("doc_id").alias("class_id"))
    known = (
        sketches.select("row_key", "content").join(entries, "content")
        .join(links, "entry", "left").join(classes, F.col("entry") == F.col("node"), "left")
        .select("row_key", F.coalesce("group", "entry").alias("leader"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
        .join(leaders, "leader")
        .select("row_key", "class_id", "n_links", (F.col("row_key") == F.col("leader")).alias("first_of_class"))
    )
    return keyed.join(known, "row_key", "left").select(
        *docs.columns,
        F.when(F.col("n_links").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first_of_class", F.lit(True)).alias("first_of_class"),
    )


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest doc_id of its near-copy class and its number of near copies."""
    docs = source_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_copies(docs).select("doc_id", "class_id", "n_links")
