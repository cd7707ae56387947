"""Pack tokenized documents into training sequences, best fit first.

Documents are sorted by decreasing length, and each goes to the open sequence
with the least room that still holds it. A segment tree over the possible
rooms finds that sequence in a logarithmic number of steps. Pieces are dealt at
random to groups of bounded size, and every group is packed on its own; only
ids and lengths travel, no texts. Documents that come in an order are dealt in
consecutive stretches instead, and the sequences are numbered in that order.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmith.llm.tables import source_table, staged
from salesmith.llm.token_counts import distinct_words
from salesmith.llm.words import slices

SEQUENCE = 2048
END_OF_DOCUMENT = 0
REMEMBERED = 1_200_000  # words that a task remembers before it starts anew
GROUP = 100_000  # pieces that one task packs together
STRETCH = 20_000  # the same for documents in an order, about: a piece moves no further than this


class OpenSequences:
    """Open sequences by the room they have left."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.filled = [0] * (2 * self.leaves)  # a node counts the open sequences below it
        self.by_room: list[list[int]] = [[] for _ in range(room + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        """Open a sequence with this much room."""
        self.by_room[room].append(sequence)
        self._change(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room of at least length, and say its room."""
        node = length + self.leaves
        while node > 1 and not self.filled[node]:
            while node > 1 and node & 1:  # a right child: what is larger lies beyond its parent
                node >>= 1
            if node <= 1:
                return None
            node += 1
        if not self.filled[node]:
            return None
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for every length, none of which is over room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    bins, n = OpenSequences(room), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = bins.tightest(length)
        if found is None:
            found, n = (n, room), n + 1
        sequence[i], offset[i] = found[0], room - found[1]
        if found[1] > length:
            bins.add(found[0], found[1] - length)
    return sequence, offset


class WordIds:
    """Token ids of words, remembered in flat arrays: word codes[i] has the ids from begin[at[i]] on."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.codes, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begin, self.ids = array("q", [0]), array("I")

    def of(self, words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts in order, and how many each text has."""
        if not len(words.code):
            return np.zeros(0, np.uint32), np.zeros(len(words.counts), np.int64)
        codes, place, word = distinct_words(words)
        if len(self.codes) > REMEMBERED:
            self.forget()
        near = np.searchsorted(self.codes, codes)
        new = np.flatnonzero(np.append(self.codes, np.uint64(0))[near] != codes) if len(self.codes) else np.arange(len(codes))
        first = len(self.begin) - 1
        for at in range(0, len(new), 10_000):
            part = [word(i) for i in new[at:at + 10_000].tolist()]
            for found in self.tokenizer.encode_batch_fast(part, add_special_tokens=False):
                self.ids.extend(found.ids)
                self.begin.append(len(self.ids))
        self.at = np.insert(self.at, near[new], np.arange(first, first + len(new)))
        self.codes = np.insert(self.codes, near[new], codes[new])
        begin, ids = np.array(self.begin), np.frombuffer(self.ids, np.uint32) if len(self.ids) else np.zeros(1, np.uint32)
        at = self.at[np.searchsorted(self.codes, codes)][place]
        length = begin[at + 1] - begin[at]
        stop = np.cumsum(length)
        source = np.arange(stop[-1]) + np.repeat(begin[at] - (stop - length), length)
        return ids[source], np.bincount(words.text, length, len(words.counts)).astype(np.int64)


@lru_cache(maxsize=4)
def _word_ids(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
    return WordIds(path)


def _pieces(path: str, room: int, order: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_ids(path)
        for batch in batches:
            for first, end, words in slices(batch.column(1), 4_000_000):
                ids, counts = tokens.of(words)
                stops = np.cumsum(counts)
                rows = []
                for text, (stop, count) in enumerate(zip(stops.tolist(), counts.tolist())):
                    own = np.append(ids[stop - count:stop], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), room)):
                        part = own[start:start + room]
                        rows.append((first + text, piece, start, len(part), zlib.crc32(part.tobytes())))
                text, *rest = zip(*rows)
                text = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(text), pa.array(rest[0], pa.int32()), *[pa.array(x, pa.int64()) for x in rest[1:]],
                     *[batch.column(c).take(text) for c in order]],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", *order])

    return run


def _packed(room: int, order: list[str]):
    def run(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([*order, "doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = best_fit(group["length"].to_numpy(), room)
        if order:  # a sequence stands where its first and longest piece does
            number = np.zeros(len(group), np.int64)
            first = sequence[offset == 0]
            number[first] = np.arange(len(first))
            sequence = number[sequence]
        return group.drop(columns=["dealt_to", *order]).assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    return run


def pack_documents(docs: DataFrame, vocabulary: str, room: int = SEQUENCE, order: Sequence[str] = (), stretch: int = STRETCH) -> DataFrame:
    """Where each piece of each document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and one end-of-document id; null and empty
    texts are that id alone. Documents longer than room are cut into pieces of
    room tokens and a shorter last one. Rows that repeat a doc_id are packed
    like others. order names long columns: sequence ids then follow the
    documents sorted by them, and only pieces of one stretch share sequences.
    Other columns are ignored.
    """
    order = list(order)
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = staged(docs.select("doc_id", "text", *order).mapInArrow(
        _pieces(vocabulary, room, order), ", ".join([columns, *[f"{c} long" for c in order]])), "pieces")
    groups = max(1, -(-pieces.count() // (stretch if order else GROUP)))
    if order:
        # written, since a range is known by its partition's number only until partitions are put together
        dealt = staged(pieces.repartitionByRange(groups, *order).withColumn("dealt_to", F.spark_partition_id().cast("long")), "stretches")
    else:
        dealt = pieces.withColumn("dealt_to", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("dealt_to").applyInPandas(_packed(room, order), f"{columns}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(source_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
