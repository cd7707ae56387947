"""Fingerprint documents so that two versions can tell which paragraphs differ.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is
added to one cell in each of three parts, and a cell keeps a count and the XOR
of its digests and of their checks. Subtracting two tables cell by cell cancels
what both texts share. Cells left with a single digest give it away; taking it
out of its other cells frees further ones, until all differing digests are
known. If that gets stuck, the pair is tried again with a table four times as
large, so texts of any length are compared in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.llm.tables import staged, with_row_key

PARTS = 3
CELLS = 24  # of a fingerprint
FIRST_TRY = 96  # cells that two texts are first compared with; versions of a text often differ in more than CELLS can tell
GROWTH = 4
SWEEPS = 3  # how often each part is searched for single digests before a larger table is tried
# Paragraphs are cut at the ends of lines and sentences, so that an edit changes only the pieces it touches.
# A longer stretch without such an end is cut after so many characters.
PARAGRAPH = 400
PIECE = rf"[^\n.!?]{{0,{PARAGRAPH}}}+[.!?]+|[^\n.!?]{{1,{PARAGRAPH}}}"


def paragraph_digests(text: Column) -> Column:
    """Digests of a text's distinct paragraphs; null and empty texts have none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check")).bitwiseAND(F.lit(0xFFFFFFFF))


def _cell(digest: Column, part: int, cells: int) -> Column:
    """The cell of one part that a digest belongs to."""
    each = cells // PARTS
    return (F.pmod(F.xxhash64(digest, F.lit(part), F.lit(cells)), F.lit(each)) + part * each).cast("int")


def _merged(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add up cells; those that cancel out go. Found digests stay rows of their own."""
    return rows.groupBy(*keys, "cell", "found").agg(
        F.sum("n").alias("n"), F.expr("bit_xor(digest)").alias("digest"), F.expr("bit_xor(proof)").alias("proof"),
    ).where("n != 0 or digest != 0 or proof != 0")


def cell_rows(entries: DataFrame, keys: list[str], cells: int) -> DataFrame:
    """Tables of `cells` cells from rows (keys, digest, n), where n is 1, or -1 for a subtracted text.

    Rows must be partitioned by the first key, so that nothing is shuffled.
    """
    digest = F.col("digest")
    placed = entries.select(*keys, "n", "digest", _check(digest).alias("proof"), F.explode(F.array(*[_cell(digest, p, cells) for p in range(PARTS)])).alias("cell"))
    return _merged(placed.withColumn("found", F.lit(None).cast("long")), keys)


def _peel(table: DataFrame, keys: list[str], part: int, cells: int) -> DataFrame:
    """Take the single digests of one part out of all parts; a digest is in one cell of a part, so it is found once."""
    each = cells // PARTS
    single = F.col("found").isNull() & (F.floor(F.col("cell") / each) == part) & (F.abs("n") == 1) & (F.col("proof") == _check(F.col("digest")))

    def row(cell: Column, found: Column, n: Column) -> Column:
        return F.struct(cell.cast("int").alias("cell"), found.cast("long").alias("found"), n.alias("n"), F.col("digest"), F.col("proof"))

    digest, none = F.col("digest"), F.lit(None)
    taken = F.array(row(F.lit(-1), digest, F.col("n")), *[row(_cell(digest, p, cells), none, -F.col("n")) for p in range(PARTS) if p != part])
    return _merged(table.select(*keys, F.explode(F.when(single, taken).otherwise(F.array(row(F.col("cell"), F.col("found"), F.col("n"))))).alias("r")).select(*keys, "r.*"), keys)


def _signed(one: str, other: str) -> Column:
    """The digests of both texts, counted 1 and -1."""
    def counted(side: str, n: int) -> Column:
        return F.transform(side, lambda d: F.struct(d.alias("digest"), F.lit(n).alias("n")))

    return F.concat(counted(one, 1), counted(other, -1))


def differing_digests(digests: DataFrame, key: str, pairs: dict[str, tuple[str, str]], results: dict[str, Column] | None = None) -> DataFrame:
    """key, pair, removed, added: the digests that only the one or only the other text of a pair has.

    pairs names two columns of digest arrays for each pair. Pairs whose texts
    have the same paragraphs give no row. results may ask for other aggregates
    of the digests found, each with n 1 or -1, instead of the two lists.
    """
    results = results or {name: F.collect_list(F.when(F.col("n") == n, F.col("found"))) for name, n in (("removed", 1), ("added", -1))}
    keys, cells, solved = [key, "pair"], FIRST_TRY, []
    listed = F.array(*[F.struct(F.lit(name).alias("pair"), F.col(a).alias("one"), F.col(b).alias("other")) for name, (a, b) in pairs.items()])
    # all cells of a document meet in the task it was dealt to here
    open_pairs = digests.repartition(key).select(key, F.explode(listed).alias("p")).select(key, "p.*").where("one != other")
    while True:
        table = cell_rows(open_pairs.select(*keys, F.explode(_signed("one", "other")).alias("e")).select(*keys, "e.*"), keys, cells)
        for _ in range(SWEEPS):
            for part in range(PARTS):
                table = _peel(table, keys, part, cells)
        tried = staged(table.groupBy(*keys).agg(
            F.count_if(F.col("found").isNull()).alias("left"),
            *[result.alias(name) for name, result in results.items()],
        ), "differences")
        solved.append(tried.where("left = 0").drop("left"))
        stuck = tried.where("left > 0").select(*keys)
        if stuck.isEmpty():
            return reduce(DataFrame.union, solved)
        cells *= GROWTH
        open_pairs = staged(open_pairs.join(stuck, keys), "stuck").repartition(key)


def table_texts(digests: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """key and, for each column of digest arrays, its table of CELLS cells as text: cell:count:digest:check, filled cells only."""
    sides = F.array(*[F.struct(F.lit(c).alias("side"), F.col(c).alias("digests")) for c in columns])
    entries = digests.repartition(key).select(key, F.explode(sides).alias("s")).select(
        key, "s.side", F.lit(1).alias("n"), F.explode("s.digests").alias("digest"))
    cell = F.concat_ws(":", F.col("cell"), F.col("n"), F.hex("digest"), F.hex("proof"))
    written = cell_rows(entries, [key, "side"], CELLS).select(key, "side", F.struct("cell", cell.alias("as_text")).alias("c"))
    return written.groupBy(key).agg(*[
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("side") == c, F.col("c")))), lambda x: x["as_text"]), " ").alias(c) for c in columns])


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of each document's text and edited_text, and how like the text they and next_text are.

    Adds fingerprint, edited_fingerprint, near_edited and near_next and drops
    the texts. Likeness is the share of distinct paragraphs that two texts have
    in common, from 0 to 1; two texts without paragraphs are alike. Null texts
    count as empty. Rows that repeat a doc_id are documents of their own. Other
    columns stay; those already named as the new ones are replaced.
    """
    texts = {"text": "own", "edited_text": "edited", "next_text": "next"}
    found = ("fingerprint", "edited_fingerprint", "near_edited", "near_next")
    others = F.struct(*[c for c in versions.columns if c not in (*texts, *found)]).alias("others")
    keyed = with_row_key(versions.select("doc_id", others, *texts), "doc_id", "text")
    digests = staged(keyed.select("row_key", "others", *[paragraph_digests(F.col(c)).alias(f"{name}_digests") for c, name in texts.items()]), "digests")
    pairs = {name: ("own_digests", f"{name}_digests") for name in ("edited", "next")}
    differing = differing_digests(digests, "row_key", pairs, {"differ": F.count("found")}).groupBy("row_key").agg(*[
        F.sum(F.when(F.col("pair") == name, F.col("differ"))).alias(f"{name}_differ") for name in pairs])

    tables = table_texts(digests, "row_key", ["own_digests", "edited_digests"])
    sizes = digests.select("row_key", "others", *[F.size(f"{name}_digests").alias(f"{name}_size") for name in texts.values()])

    def likeness(name: str) -> Column:
        both, differ = F.col("own_size") + F.col(f"{name}_size"), F.coalesce(F.col(f"{name}_differ"), F.lit(0))
        return F.when(both == 0, F.lit(1.0)).otherwise((both - differ) / (both + differ))

    return sizes.join(tables, "row_key", "left").join(differing, "row_key", "left").select(
        "others.*",
        F.coalesce("own_digests", F.lit("")).alias("fingerprint"), F.coalesce("edited_digests", F.lit("")).alias("edited_fingerprint"),
        likeness("edited").alias("near_edited"), likeness("next").alias("near_next"),
    )
