"""Score texts with a hidden Markov language model trained on the corpus itself.

Each hidden state has its own word frequencies, and states follow each other with
learned probabilities, so a state comes to stand for a language or a kind of text.
Words are counted over the whole corpus. Those of similar frequency share symbols:
a state gives each symbol a probability, and the symbol passes it on to its words
by their counts. So the states' tables stay of one size however many words there
are, and with a single state the model comes down to plain word frequencies.

Training is Baum-Welch: tasks add up the expected counts of their texts, Spark adds
those of all tasks, and the sums make the next model. A text's score is exact: the
forward recursion goes over all of its words, scaled at each so that nothing underflows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmith.llm.tables import source_table, staged
from salesmith.llm.words import Words, text_buffer

STATES = 8
ROUNDS = 6  # of training
PIECE = 128  # training cuts texts into pieces of so many words
BLOCK_BYTES = 4_000_000  # texts whose words are looked up together; a longer text is a block of its own
LEVELS, BUCKETS = 24, 2700  # a level's words differ in frequency by less than four times
SYMBOLS = 1 + LEVELS * BUCKETS  # the first one is for words that training texts don't hold
SHARED = 0.02  # share of each state's probability that follows the frequencies of all texts
TRAINING_TOKENS, SCORING_TOKENS = 500_000, 2_000_000  # worked on together
END = 0  # code of the end of a text
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

BLOCKS = "doc_id array<long>, trained array<boolean>, lengths array<int>, tokens array<int>, codes array<long>, seen array<long>"
SEQUENCES = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, within double, symbols binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks: each block's distinct words with their training counts, and every token's place among them."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
            words = Words(LOWER[data[offsets[at]:offsets[end]]], offsets[at:end + 1] - offsets[at])
            codes, place = np.unique(words.code, return_inverse=True)
            lengths = words.counts + 1
            tokens = np.zeros(lengths.sum(), np.int32)
            tokens[np.arange(len(place)) + words.text] = place + 1
            trained = batch.column("trained").slice(at, end - at)
            seen = np.bincount(tokens[np.repeat(trained.to_numpy(zero_copy_only=False), lengths)], minlength=len(codes) + 1)
            columns = [batch.column("doc_id").slice(at, end - at), trained, pa.array(lengths, pa.int32()), pa.array(tokens),
                       pa.array(np.append(np.uint64(END), codes).view(np.int64)), pa.array(seen)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                names=["doc_id", "trained", "lengths", "tokens", "codes", "seen"])
            at = end


def _word_table(blocks: DataFrame) -> DataFrame:
    """Each block's words with their count in all training texts and their symbol; first marks one row of each word."""
    word = blocks.select("block", F.posexplode(F.arrays_zip("codes", "seen"))).select("block", "pos", "col.codes", "col.seen")
    level = F.least(F.floor(F.log2("count") / 2), F.lit(LEVELS - 1))
    return (
        word.withColumn("first", F.row_number().over(Window.partitionBy("codes").orderBy("block")) == 1)
        .withColumn("count", F.sum("seen").over(Window.partitionBy("codes")))
        .select("block", "pos", "first", "count",
                F.when(F.col("count") == 0, 0).otherwise(1 + level * BUCKETS + F.pmod("codes", F.lit(BUCKETS))).cast("int").alias("symbol"))
    )


def _sequences(mass: np.ndarray):
    """Each text's symbols and what doesn't depend on states, from a block and its words' counts."""
    everything = mass.sum()

    def run(block: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("pos")
        count, symbol = (words.column(c).to_numpy() for c in ("count", "symbol"))
        row = block.slice(0, 1)
        doc_id, trained, lengths, tokens = (row.column(c).combine_chunks().flatten() for c in ("doc_id", "trained", "lengths", "tokens"))
        lengths, tokens = lengths.to_numpy(), tokens.to_numpy()
        begin = np.cumsum(lengths) - lengths
        sums = [np.add.reduceat(values[tokens], begin) for values in (
            (count > 0).astype(np.int64), np.log10((count + 0.5) / everything), np.log10((count + 0.5) / mass[symbol]))]
        symbols = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
            None, pa.py_buffer(np.append(begin, len(tokens)).astype(np.int64) * 2), pa.py_buffer(symbol.astype("<u2")[tokens])])
        return pa.table([doc_id, trained, pa.array(lengths, pa.int64()), *map(pa.array, sums), symbols.cast(pa.binary())],
                        names=["doc_id", "trained", "n_tokens", "n_known", "base_score", "within", "symbols"])

    return run


@dataclass
class StateModel:
    """starts holds probabilities of the first state, of a text and of a later piece; moves and emits those of the next state and of symbols."""

    starts: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def untrained(cls, prior: np.ndarray, states: int) -> StateModel:
        """Lasting states whose frequencies differ from the prior at random."""
        tilt = np.random.Generator(np.random.PCG64(1)).uniform(0.5, 1.5, (len(prior), states))
        moves = np.full((states, states), 0.1 / max(states - 1, 1))
        np.fill_diagonal(moves, 0.9 if states > 1 else 1.0)
        return cls(np.full((2, states), 1 / states), moves, _emissions(prior, prior[:, None] * tilt))

    @classmethod
    def from_counts(cls, prior: np.ndarray, counts: np.ndarray) -> StateModel:
        """The model that expected counts of symbols, moves and starts (in this order of rows) make."""
        states = counts.shape[1]
        moves, starts = counts[SYMBOLS:SYMBOLS + states] + 0.1, counts[SYMBOLS + states:] + 0.1
        return cls(starts / starts.sum(1, keepdims=True), moves / moves.sum(1, keepdims=True), _emissions(prior, counts[:SYMBOLS]))


def _emissions(prior: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each state's own share of the symbols, mixed with the prior; unseen words keep the prior."""
    counts = np.where(np.arange(len(prior))[:, None] > 0, counts, 0.0)
    own = counts / np.maximum(counts.sum(0), 1e-300)
    own[:, counts.sum(0) == 0] = (prior / max(1 - prior[0], 1e-300))[:, None]
    emits = (1 - SHARED) * (1 - prior[0]) * own + SHARED * prior[:, None]
    emits[0] = prior[0]
    return emits


class Steps:
    """Sequences laid out by step: rows at[t] to at[t + 1] hold token t of every sequence that has one, the longest first."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        falling = lengths[self.order]
        self.active = np.searchsorted(-falling, -np.arange(falling[0]), "left")
        self.at = np.concatenate([[0], np.cumsum(self.active)])
        rank = np.empty(len(lengths), np.int64)
        rank[self.order] = np.arange(len(lengths))
        step = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.place = self.at[step] + np.repeat(rank, lengths)
        self.symbols = np.empty(len(symbols), np.int64)
        self.symbols[self.place] = symbols

    def forward(self, model: StateModel, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's state probabilities given all tokens so far, and its token's probability given those before."""
        states = model.emits[self.symbols]
        scale = np.empty(len(states))
        now = model.starts[kind[self.order]]
        for begin, end in zip(self.at[:-1].tolist(), self.at[1:].tolist()):
            row = states[begin:end]
            row *= now[:end - begin]
            total = scale[begin:end]
            np.add.reduce(row, 1, out=total)
            row /= total[:, None]
            now = row @ model.moves
        return states, scale


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All symbols of a column of sequences, and each one's length."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], "<u2")[offsets[0] // 2:offsets[-1] // 2], np.diff(offsets) // 2


def _parts(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int]]:
    """(first, end, first token, end token) of consecutive sequences of about size tokens together."""
    ends, at = np.cumsum(lengths), 0
    while at < len(lengths):
        before = int(ends[at] - lengths[at])
        end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield at, end, before, int(ends[end - 1])
        at = end


def _expected_counts(model: StateModel):
    """One task's expected counts of symbols, moves and starts by state."""
    states = len(model.moves)

    def add(counts: np.ndarray, symbols: np.ndarray, lengths: np.ndarray) -> None:
        n_pieces = -(-lengths // PIECE)
        pieces = np.full(n_pieces.sum(), PIECE)
        last = np.cumsum(n_pieces) - 1
        pieces[last] = lengths - (n_pieces - 1) * PIECE
        kind = np.ones(len(pieces), np.int64)
        kind[last - n_pieces + 1] = 0
        for first, end, begin, stop in _parts(pieces, TRAINING_TOKENS):
            steps = Steps(symbols[begin:stop], pieces[first:end])
            before, scale = steps.forward(model, kind[first:end])
            moved = np.zeros((states, states))
            after = np.ones((steps.active[-1], states))
            for t in range(len(steps.active) - 1, -1, -1):
                row = slice(steps.at[t], steps.at[t + 1])
                known = before[row].copy()
                before[row] *= after
                if t:
                    told = model.emits[steps.symbols[row]] * after / scale[row, None]
                    earlier = before[steps.at[t - 1]:steps.at[t - 1] + len(known)]
                    moved += earlier.T @ told
                    after = np.ones((steps.active[t - 1], states))
                    after[:len(known)] = told @ model.moves.T
            for k in range(states):
                counts[:SYMBOLS, k] += np.bincount(steps.symbols, before[:, k], SYMBOLS)
                counts[SYMBOLS + states:, k] += np.bincount(kind[first:end][steps.order], before[:len(steps.order), k], 2)
            counts[SYMBOLS:SYMBOLS + states] += model.moves * moved

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((SYMBOLS + states + 2, states))
        for batch in batches:
            if batch.num_rows:
                add(counts, *_texts(batch.column("symbols")))
        row = np.flatnonzero(counts.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(row), *map(pa.array, counts[row].T.copy())], names=["row", *[f"s{k}" for k in range(states)]])

    return run


def _scored(model: StateModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            symbols, lengths = _texts(batch.column("symbols"))
            score = batch.column("within").to_numpy().copy()
            for first, end, begin, stop in _parts(lengths, SCORING_TOKENS):
                steps = Steps(symbols[begin:stop], lengths[first:end])
                _, scale = steps.forward(model, np.zeros(end - first, np.int64))
                score[first:end] += np.add.reduceat(np.log10(scale)[steps.place], np.cumsum(lengths[first:end]) - lengths[first:end])
            kept = batch.drop_columns(["symbols", "within"])
            yield kept.append_column("score", pa.array(score))

    return run


def train(sequences: DataFrame, prior: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> StateModel:
    """Baum-Welch over all training texts; what reaches Spark's driver is one row of counts for each symbol and state."""
    model = StateModel.untrained(prior, states)
    learned_from = sequences.where("trained").select("symbols")
    names = [f"s{k}" for k in range(states)]
    for _ in range(rounds):
        tasks = learned_from.mapInArrow(_expected_counts(model), ", ".join(["row long", *[f"{n} double" for n in names]]))
        rows = tasks.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        counts = np.zeros((SYMBOLS + states + 2, states))
        counts[rows["row"]] = rows[names]
        model = StateModel.from_counts(prior, counts)
    return model


def score_texts(docs: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, trained, n_tokens, n_known, train_tokens, base_score and score for every row of (doc_id, text, trained).

    The model learns from rows whose trained is true. A text's tokens are its
    words, with A-Z in lower case, and one end; null is the empty text. n_known
    counts tokens that training texts hold, train_tokens all tokens of these.
    base_score is the log10 probability by plain word frequencies with half a
    count added, score the hidden Markov model's. Without training texts both
    are 0. Repeated rows and ids are texts of their own; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce("trained", F.lit(False)).alias("trained"))
    blocks = staged(docs.mapInArrow(_blocks, BLOCKS).withColumn("block", F.monotonically_increasing_id()), "blocks")
    words = staged(_word_table(blocks), "words")
    totals = words.where("first and count > 0").groupBy("symbol").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toPandas()
    mass = np.zeros(SYMBOLS)
    mass[0] = 0.5
    mass[totals["symbol"]] = totals["tokens"] + 0.5 * totals["words"]
    same_block = blocks.select("block", "doc_id", "trained", "lengths", "tokens").groupBy("block").cogroup(words.select("block", "pos", "count", "symbol").groupBy("block"))
    sequences = staged(same_block.applyInArrow(_sequences(mass), SEQUENCES), "sequences")
    model = train(sequences, mass / mass.sum(), states, rounds)
    scored = sequences.mapInArrow(_scored(model), "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(int(totals["tokens"].sum())).cast("long")).select(
        "doc_id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored by a model that four fifths of them trained."""
    docs = source_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(docs.withColumn("trained", ~held_out)).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
