"""Count the tokens of texts by merging byte pairs, without making token ids.

A word's tokens are its initial symbols less the merges that apply to it. The
lowest-ranked adjacent pair is merged first; pairs wait in a heap, and symbols
are linked to their neighbours, so a word of n symbols takes O(n log n) steps.
Each task counts a word once and remembers the result for its later texts.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmith.llm.tables import source_table
from salesmith.llm.words import Words, slices

REMEMBERED = 700_000  # words that a task remembers before it starts anew
LIMIT = 2048


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no ranked pair of neighbours remains."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get((a, b))) is not None]
    heapq.heapify(heap)
    left = n
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != a or j >= n or symbols[j] != b:
            continue  # one of the two was merged meanwhile
        symbols[i], symbols[j] = a + b, ""
        left -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get((a + b, symbols[k]))) is not None:
                heapq.heappush(heap, (rank, i, a + b, symbols[k]))
        h = before[i]
        if h >= 0 and (rank := ranks.get((symbols[h], a + b))) is not None:
            heapq.heappush(heap, (rank, h, symbols[h], a + b))
    return left


class WordSplitter:
    """Cuts words into the pieces that a tokenizers .json vocabulary never merges across."""

    def __init__(self, vocabulary: dict):
        self.pieces = regex.compile(vocabulary["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("(" + ("|".join(regex.escape(t["content"]) for t in vocabulary["added_tokens"]) or "(?!)") + ")")

    def split(self, word: str) -> tuple[list[str], list[str]]:
        """The word's pieces in order, in lower case, and which of them are special strings."""
        if "<" not in word:
            return self.pieces.findall(self.folded(word)), []
        parts = self.special.split(word)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.pieces.findall(self.folded(part)))], parts[1::2]

    @staticmethod
    def folded(text: str) -> str:
        """Composed characters in lower case, taken letter by letter, so that a final sigma has no form of its own."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordTokens:
    """Token counts of single words under a byte-level BPE vocabulary file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        self.splitter = WordSplitter(vocabulary)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(vocabulary["model"]["merges"])}
        self.end = vocabulary["model"]["end_of_word_suffix"] or ""
        self.letters = byte_letters()

    def count(self, word: str) -> int:
        """Tokens of one word; each special string inside it is one token."""
        pieces, special = self.splitter.split(word)
        total = 0
        for piece in pieces:
            symbols = [self.letters[b] for b in piece.encode()]
            symbols[-1] += self.end
            total += 1 if len(symbols) == 1 or piece in special else merged_length(symbols, self.ranks)
        return total


@lru_cache(maxsize=4)
def _remembered(path: str) -> tuple[WordTokens, dict[int, int]]:
    return WordTokens(path), {}


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, Callable[[int], str]]:
    """Distinct word codes, each word's place among them, and a way to read the i-th distinct word."""
    codes, first, place = np.unique(words.code, return_index=True, return_inverse=True)
    data = words.data.tobytes()
    begin, end = words.begin[first].tolist(), words.end[first].tolist()
    return codes, place, lambda i: data[begin[i]:end[i]].decode("utf-8", "replace")


def _count(path: str, n_columns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, known = _remembered(path)
        for batch in batches:
            for first, end, words in slices(batch.column("text")):
                codes, place, word = distinct_words(words)
                if len(known) > REMEMBERED:
                    known.clear()
                codes = codes.tolist()
                for i, code in enumerate(codes):
                    if code not in known:
                        known[code] = tokens.count(word(i))
                counts = np.array([known[code] for code in codes], np.float64)
                total = np.bincount(words.text, counts[place], end - first) if len(codes) else np.zeros(end - first)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_pydict({name: part.column(name) for name in part.schema.names[:n_columns]} | {
                    "n_bytes": pa.array(np.diff(words.offsets)), "n_tokens": pa.array(total.astype(np.int64))})

    return run


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """docs without its text, with n_bytes (UTF-8), n_tokens and over_limit.

    vocabulary is the path of a tokenizers .json file that every executor can
    read: byte-level BPE whose special strings hold no white space. A null text
    counts as empty. Every row is kept, repeated ones too; columns already
    named as the new ones are replaced.
    """
    docs = docs.drop("n_bytes", "n_tokens", "over_limit")
    others = [c for c in docs.columns if c != "text"]
    schema = T.StructType([*docs.select(*others).schema.fields, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    counted = docs.select(*others, "text").mapInArrow(_count(vocabulary, len(others)), schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one training sequence."""
    docs = source_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
