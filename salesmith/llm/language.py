"""Tell the language of texts, and of each span of mixed-language texts.

A word's letters belong to a script, and only languages written in it are
candidates. Letter trigrams score each candidate. Viterbi then finds the best
sequence of languages over a text's words, paying a penalty for each switch, so
that a single odd word doesn't break a span. The text's language is the one
with the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmith.llm.tables import source_table
from salesmith.llm.words import mix, text_buffer

SCRIPTS = {  # first and last code points of letters that tell a script
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "thai": [(0x0E00, 0x0E7F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
TRIGRAMS = 1 << 16  # trigrams are hashed to so many counters
SAMPLE = 2000  # labelled documents of each language that the scores are learned from, about
SWITCH = 12.0  # log-probability that a change of language costs
USED = 0.001  # a language is written in the scripts that hold this share of its letters
SLICE_BYTES = 500_000  # texts are read in slices of about this size, which bounds memory
PATH_SLICES = 8  # slices whose texts Viterbi goes through together
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point below 0x30000: its lower-case letter, 0 if it is none, and its script's number."""
    fold = np.array([ord(low) if len(low := c.lower()) == 1 and c.isalpha() else ord(c) * c.isalpha() for c in map(chr, range(0x30000))], np.uint32)
    script = np.zeros(0x30000, np.int64)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first:last + 1] = number
    return fold, script


class Letters:
    """Letters, words and hashed trigrams of a slice of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        fold, script = _letters()
        # a blank before each text keeps words of two texts apart
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        self.starts = starts
        letters = np.zeros(len(points) + len(offsets), np.uint32)
        place = np.arange(len(points)) + np.searchsorted(starts, np.arange(len(points)), "right")
        letters[place] = fold[np.minimum(points, 0x2FFFF)]
        self.script = script[letters]
        padded = np.concatenate([np.zeros(1, np.uint32), letters]).astype(np.uint64)
        gram = mix((padded[:-2] << np.uint64(42)) ^ (padded[1:-1] << np.uint64(21)) ^ padded[2:]) if len(letters) > 1 else np.zeros(0, np.uint64)
        self.gram = (gram & np.uint64(TRIGRAMS - 1)).astype(np.int64)  # gram i is centred on letter i
        inside = letters > 0
        edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        self.begin, self.end = edge[::2], edge[1::2]
        self.text = np.searchsorted(starts + np.arange(len(starts)), self.begin, "right") - 1


def _letter_slices(texts: pa.Array) -> Iterator[tuple[int, int, Letters]]:
    data, offsets = text_buffer(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, end, Letters(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


def _sums(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, 0, dtype=np.float64)])
    return total[end] - total[begin]


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts, and behind them letter counts by script, of each language in a batch."""
    for batch in batches:
        for first, end, letters in _letter_slices(batch.column(1)):
            names, of = np.unique(np.array(batch.column(0).slice(first, end - first).to_pylist(), object).astype(str), return_inverse=True)
            size = TRIGRAMS + len(SCRIPTS) + 1
            length = letters.end - letters.begin
            at = np.arange(length.sum()) + np.repeat(letters.begin - (np.cumsum(length) - length), length)
            lang = np.repeat(of[letters.text], length)
            counts = np.bincount(lang * size + letters.gram[at], minlength=len(names) * size)
            counts += np.bincount(lang * size + TRIGRAMS + letters.script[at], minlength=len(names) * size)
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[seen // size]), pa.array(seen % size), pa.array(counts[seen])], names=["lang", "feature", "n"])


class LanguageModel:
    """Log-probabilities of trigrams and the scripts in use, for each language."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        grams, scripts = counts[:, :TRIGRAMS] + 0.5, counts[:, TRIGRAMS:]
        self.scores = np.ascontiguousarray(np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32))
        used = scripts >= USED * np.maximum(scripts.sum(1, keepdims=True), 1)
        used[:, ~used.any(0)] = True  # no language is known for the script: all stay candidates
        self.barred = np.where(used.T, 0.0, -1e6)


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from (text, lang): about `sample` different texts of each language, chosen by a hash.

    Copies of a text count once. Rows without text or lang are left out. What reaches Spark's driver is one
    count for each language and trigram counter, whatever the input's size.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, TRIGRAMS + len(SCRIPTS) + 1)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()
    rows = chosen.mapInArrow(_tally, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.zeros((len(names), TRIGRAMS + len(SCRIPTS) + 1))
    counts[rows["lang"].map(names.index).astype(int), rows["feature"]] = rows["n"]
    return LanguageModel(names, counts)


def best_path(scores: np.ndarray, first: np.ndarray, count: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi for many sequences at once: the best language of every row of scores.

    Sequence i has the rows first[i] to first[i] + count[i] - 1. All sequences
    move on by one word together, the longest ones last to end.
    """
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    longest = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(longest), "left")  # sequences with more than t words
    switched = np.zeros(scores.shape, bool)
    leader = np.zeros(len(scores), np.int16)
    total = np.zeros((len(count), scores.shape[1]))
    for t in range(longest):
        n, at = active[t], first[:active[t]] + t
        now = total[:n]
        best = now.max(1, keepdims=True) - penalty
        switched[at] = now < best
        leader[at] = now.argmax(1)
        total[:n] = np.maximum(now, best) + scores[at]
    path = np.zeros(len(scores), np.int16)
    state = total.argmax(1) if len(count) else np.zeros(0, np.int64)
    for t in range(longest - 1, -1, -1):
        n, at = active[t], first[:active[t]] + t
        path[at] = state[:n]
        state[:n] = np.where(switched[at, state[:n]], leader[at], state[:n])
    return path


class Scored:
    """Words of a slice of texts with their scores; what is kept of Letters until the path is known."""

    def __init__(self, first: int, end: int, letters: Letters, model: LanguageModel):
        self.first, self.n = first, end - first
        self.text, self.length = letters.text, letters.end - letters.begin
        self.count = np.bincount(letters.text, minlength=self.n)
        self.start = letters.begin - letters.starts[letters.text] - letters.text - 1  # in code points of the text
        self.scores = np.zeros((len(self.text), len(model.names)))
        for k in range(len(model.names) if len(self.text) else 0):
            self.scores[:, k] = _sums(model.scores[:, k][letters.gram], letters.begin, np.minimum(letters.end, len(letters.gram)))
        self.scores += model.barred[letters.script[letters.begin]]


def _labelled(part: Scored, path: np.ndarray, names: np.ndarray) -> dict[str, pa.Array]:
    """The new columns of a slice of texts, given the language of each word."""
    known = len(names) - 1
    lang, score = np.full(part.n, known), np.zeros(part.n)
    if len(path):
        letters_of = np.bincount(part.text * known + path, part.length, part.n * known).reshape(part.n, -1)
        some = part.count > 0
        lang[some] = letters_of.argmax(1)[some]
        score[some] = letters_of.max(1)[some] / letters_of.sum(1)[some]
    text = part.text[:len(path)]
    begins = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (text[1:] != text[:-1])]))[:len(path)]
    ends = np.append(begins[1:], len(path))[:len(begins)] - 1
    spans = pa.StructArray.from_arrays([
        pa.array(names[path[begins]], pa.string()), pa.array(part.start[begins], pa.int64()),
        pa.array(part.start[ends] + part.length[ends] - part.start[begins], pa.int64())], ["lang", "start", "length"])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text[begins], minlength=part.n))]).astype(np.int32)
    return {"lang_pred": pa.array(names[lang], pa.string()), "score": pa.array(score), "lang_spans": pa.ListArray.from_arrays(pa.array(offsets), spans)}


def _identify(model: LanguageModel, n_columns: int):
    names = np.array([*model.names, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = (Scored(first, end, letters, model) for first, end, letters in _letter_slices(batch.column("text")))
            while parts := list(islice(scored, PATH_SLICES)):
                count = np.concatenate([p.count for p in parts])
                scores = np.concatenate([p.scores for p in parts])
                path = best_path(scores, np.cumsum(count) - count, count, SWITCH) if model.names else np.zeros(0, np.int64)
                at = 0
                for p in parts:
                    own = batch.slice(p.first, p.n)
                    yield pa.RecordBatch.from_pydict(
                        {name: own.column(name) for name in own.schema.names[:n_columns]} | _labelled(p, path[at:at + len(p.text)], names))
                    at += len(p.text)

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with lang_pred, score (its share of the letters) and lang_spans (language, first code point, length).

    lang_pred is `und`, with score 0 and no spans, where the text is null or
    has no letter, and everywhere if the model has learned no language. Only
    the text is looked at. Repeated rows stay; columns already named as the
    new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "lang_spans")
    schema = T.StructType([
        *docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("lang_spans", T.ArrayType(T.StructType([
            T.StructField("lang", T.StringType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))),
    ])
    return docs.mapInArrow(_identify(model, len(docs.columns)), schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a fixed quarter of the ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled documents that are not held out."""
    docs = source_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_spans")
