"""The hidden Markov language model against sums over all paths of states, on texts made up for the tests."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from salesmith.llm import state_model
from salesmith.llm.state_model import SYMBOLS, StateModel, Steps, score_texts


@pytest.fixture
def model():
    rng = np.random.default_rng(4)
    share = lambda *shape: (x := rng.random(shape)) / x.sum(-1, keepdims=True)
    emits = np.zeros((SYMBOLS, 3))
    emits[:5] = share(3, 5).T
    return StateModel(share(2, 3), share(3, 3), emits)


def paths(model, symbols, kind=0):
    """(path, probability together with the symbols) for every path of states."""
    for path in product(range(3), repeat=len(symbols)):
        p = model.starts[kind, path[0]] * math.prod(model.moves[a, b] for a, b in zip(path, path[1:]))
        yield path, p * math.prod(model.emits[s, k] for s, k in zip(symbols, path))


def test_forward_recursion_sums_over_all_paths(model):
    texts = [[1, 4, 2, 2, 0], [3], [2, 0], [0, 0, 1, 4, 4, 3], [1, 2]]
    lengths = np.array([len(t) for t in texts])
    steps = Steps(np.concatenate(texts), lengths)
    _, scale = steps.forward(model, np.zeros(len(texts), np.int64))
    got = np.add.reduceat(np.log(scale)[steps.place], np.cumsum(lengths) - lengths)
    assert np.allclose(got, [math.log(sum(p for _, p in paths(model, t))) for t in texts])


def test_expected_counts_weigh_all_paths(model, monkeypatch):
    monkeypatch.setattr(state_model, "PIECE", 4)
    texts = [[1, 4, 2, 2, 0, 3], [3], [2, 0, 1, 1]]
    want = np.zeros((SYMBOLS + 5, 3))
    for text in texts:
        for begin in range(0, len(text), 4):
            piece, kind = text[begin:begin + 4], int(begin > 0)
            total = sum(p for _, p in paths(model, piece, kind))
            for path, p in paths(model, piece, kind):
                want[SYMBOLS + 3 + kind, path[0]] += p / total
                for a, b in zip(path, path[1:]):
                    want[SYMBOLS + a, b] += p / total
                for symbol, state in zip(piece, path):
                    want[symbol, state] += p / total
    batch = pa.RecordBatch.from_arrays([pa.array([np.array(t, "<u2").tobytes() for t in texts], pa.binary())], names=["symbols"])
    found = next(state_model._expected_counts(model)(iter([batch]))).to_pandas()
    got = np.zeros_like(want)
    got[found["row"]] = found[["s0", "s1", "s2"]]
    assert np.allclose(got, want)


def made_up_texts(n=240):
    """Texts in two invented languages with few words in common."""
    rng = random.Random(2)
    languages = [[a + b for a in "bdk" for b in ("a", "e", "ist", "und")], [a + b for a in "lmr" for b in ("o", "oux", "ion", "es")]]
    return [" ".join(rng.choices(languages[i % 2] + ["et"], k=rng.randint(5, 40))) for i in range(n)]


def test_scores(spark):
    rows = [(i, t, i % 5 != 1, 1.5) for i, t in enumerate(made_up_texts())]
    rows += [(900, None, True, 0.0), (901, "", False, 0.0), (902, "BA ba\x0bBa É é", True, 0.0), (902, "new words\there", False, 0.0), (None, "ba", None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trained boolean, score double")
    tokens = [[w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for _, t, _, _ in rows]
    counts = Counter(w for t, row in zip(tokens, rows) if row[2] for w in t)
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(r[0]), bool(r[2]), len(t), sum(counts[w] > 0 for w in t), n, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t)) for t, r in zip(tokens, rows))

    scored = score_texts(docs, states=2).collect()
    got = sorted((str(r["doc_id"]), *r[1:6]) for r in scored)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert [g[5] for g in got] == pytest.approx([w[5] for w in want])
    # on held-out texts, two states tell two languages apart
    held_out = [r for r in scored if not r["trained"] and r["doc_id"] is not None and r["doc_id"] < 900]
    gain = sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out)
    assert gain > 0.15
    again = {r["doc_id"]: r["score"] for r in score_texts(docs.repartition(7), states=2).collect()}
    assert all(again[r["doc_id"]] == pytest.approx(r["score"]) for r in held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", False), (2, None, False)], "doc_id long, text string, trained boolean")
    assert [tuple(r)[2:] for r in score_texts(docs).orderBy("doc_id").collect()] == [(3, 0, 0, 0.0, 0.0), (1, 0, 0, 0.0, 0.0)]
    assert score_texts(docs.limit(0)).count() == 0
