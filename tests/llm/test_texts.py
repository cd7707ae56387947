"""Text operators against brute force on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmith.llm.chat import conversation_digests, format_windows
from salesmith.llm.fingerprints import compare_versions
from salesmith.llm.language import identify_languages, learn_languages
from salesmith.llm.main_text import extract_main_text, main_text
from salesmith.llm.mixing import mix_sources, period_order, whole_shares
from salesmith.llm.near_copies import near_copies
from salesmith.llm.near_vectors import near_vectors
from salesmith.llm.packing import best_fit, pack_documents
from salesmith.llm.repeats import remove_repeats
from salesmith.llm.token_counts import count_tokens

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id long, text string, n_words string, class_id string"  # two columns whose names clash with results


@pytest.fixture(scope="module")
def texts():
    """Invented word texts with copies, near copies, shared passages, runs of one word and empty ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    rows = []
    for i in range(120):
        words = [word() for _ in range(rng.randint(1, 150))]
        if i % 3 == 0:
            words[len(words) // 2:len(words) // 2] = passage[rng.randint(0, 20):rng.randint(35, 60)]
        if i % 5 == 4:
            words = rows[rng.randrange(len(rows))].split()
            words[rng.randrange(len(words))] = word()
        rows.append(rng.choice([" ", "\n", "\t "]).join(words))
    rows += [rows[0], rows[1], "same " * 70, "same " * 45, "a b " * 40, "", " \n ", "x", "x", "eins zwei drei", "é ü " * 30]
    return rows


def brute_repeats(rows, width=20):
    seen, out = set(), []
    for text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            gone |= set(range(i, i + width)) if window in seen else set()
            seen.add(window)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize("sample", [1, 64])
def test_repeated_windows_are_removed(spark, texts, monkeypatch, sample):
    monkeypatch.setattr("salesmith.llm.repeats.SAMPLE", sample)  # 1 deals frequent symbols out over tasks
    docs = spark.createDataFrame([(i, t, "old", None) for i, t in enumerate(texts)] + [(999, None, None, None)], DOCS)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in remove_repeats(docs, separator=" ").collect()}
    assert got.pop(999) == (0, 0, None)
    assert [got[i] for i in range(len(texts))] == brute_repeats(texts)


def test_near_copies_match_brute_force(spark, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    links = defaultdict(set)
    for i, a in enumerate(sets):
        links[i] = {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) / len(a | b) >= 0.8}
    docs = spark.createDataFrame([(i, t, None, "old") for i, t in enumerate(texts)] + [(None, None, None, None), (None, None, None, None)], DOCS)
    rows = near_copies(docs).collect()
    got = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    assert len(rows) == len(texts) + 2
    assert {i: got[i]["n_links"] for i in got} == {i: len(links[i]) for i in range(len(texts))}
    assert all(got[i]["class_id"] == got[j]["class_id"] <= i for i in got for j in links[i])


def test_empty_documents_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert remove_repeats(docs).count() == near_copies(docs).count() == 0
    assert identify_languages(docs, learn_languages(docs)).count() == 0
    assert mix_sources(docs, {"a": 1.0}).count() == 0
    assert pack_documents(docs, VOCABULARY).count() == count_tokens(docs, VOCABULARY).count() == 0


def test_tokens_equal_the_tokenizers_library(spark, texts):
    odd = ["a<|endoftext|>b <|startoftext|>", "ΣΑΣ ὈΔΥΣΣΕΎΣ", "İstanbul don't I'LL've 123", "日本 🙂🙂 x\u0085y", "word " * 3000, None]
    rows = list(enumerate([*texts, *odd]))
    expected = [e.ids for e in Tokenizer.from_file(VOCABULARY).encode_batch([t or "" for _, t in rows], add_special_tokens=False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, VOCABULARY).collect()} == {i: len(ids) for i, ids in enumerate(expected)}
    packed, places = pack_documents(docs, VOCABULARY).collect(), defaultdict(list)
    assert sum(p["length"] for p in packed) == sum(len(ids) + 1 for ids in expected)
    for p in packed:
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    for rows in places.values():
        rows.sort()
        assert [o for o, _ in rows] == [sum(n for _, n in rows[:i]) for i in range(len(rows))] and sum(n for _, n in rows) <= 2048


def test_best_fit_takes_the_tightest_sequence():
    lengths, room = np.random.default_rng(1).integers(1, 101, 500), 100
    left, expected = [], 0
    for n in sorted(lengths.tolist(), reverse=True):
        fits = [r for r in left if r >= n]
        if fits:
            left.remove(min(fits))
            left.append(min(fits) - n)
        else:
            left.append(room - n)
            expected += 1
    assert len(set(best_fit(lengths, room)[0].tolist())) == expected


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)  # invented languages: letters drawn from different sets
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(6)) for _ in range(40))
    letters = {"aa": "abcde", "bb": "efghi", "cc": "жзикл"}
    train = spark.createDataFrame([(make(s), lang) for lang, s in letters.items() for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    rows = [(lang, make(s)) for lang, s in letters.items()] + [("und", None), ("und", "12 !"), ("aa", make("abcde") + " 5 " + make("fghi")[:80])]
    got = identify_languages(spark.createDataFrame(rows, "lang string, text string"), learn_languages(train)).collect()
    assert [r["lang_pred"] for r in got] == [lang for lang, _ in rows]
    assert [s["lang"] for s in got[-1]["lang_spans"]] == ["aa", "bb"] and 0.5 < got[-1]["score"] < 1


def test_mixture_stays_within_a_block_of_its_target(spark):
    slots = whole_shares({"a": 5, "b": 3, "c": 1.7, None: 0.01}, 200)
    seen = defaultdict(int)
    for now, source in enumerate(period_order(slots), 1):
        seen[source] += 1
        assert all(abs(seen[s] - now * n / 200) < 1 for s, n in slots.items())
    docs = spark.createDataFrame([(i % 50, "t" * 99, s) for i, s in enumerate(["a", "b", None] * 40)], "doc_id long, text string, source string")
    clashing = docs.selectExpr("*", "1 as block", "2 as turns")
    assert mix_sources(clashing, {"a": 2.0, "b": 1.0}, block_bytes=300).where("block = 1 and turns = 2").count() == 120


def test_languages_are_learned_from_different_texts(spark):
    copies = [(f"abc abd {i}", "aa") for i in range(3)] * 1000 + [(f"xyz xyy {i}", "bb") for i in range(3)]  # invented languages
    model = learn_languages(spark.createDataFrame(copies, "text string, lang string"), sample=5)
    assert model.names == ["aa", "bb"]
    assert np.ptp(model.scores.min(0)) < 0.001  # as many letters were learned of both: copies count once


def test_sequences_follow_the_target_weights(spark):
    # invented texts: source a has four times the bytes of b, but both have the same weight
    rows = [(i, "word " * (20 + i * 7 % 50), "b" if i % 5 == 0 else "a") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"a": 1.0, "b": 1.0}, block_bytes=1000)
    packed = pack_documents(mixed, VOCABULARY, 256, ["slot", "place_in_slot"], 500).join(docs, "doc_id").orderBy("sequence_id").collect()
    assert len(packed) == 4000
    for at in range(0, 1200, 300):  # b lasts for about 1600 documents
        tokens = [(p["source"], p["length"]) for p in packed[at:at + 300]]
        assert 0.4 < sum(n for s, n in tokens if s == "b") / sum(n for _, n in tokens) < 0.6
    assert {p["source"] for p in packed[-1500:]} == {"a"}


def test_every_small_source_follows_its_own_weight(spark):
    # 3000 equal small sources and a large one of the same total weight
    rows = spark.range(12_000).selectExpr("id AS doc_id", "repeat('t', 99) AS text", "IF(id < 6000, 'large', concat('s', id % 3000)) AS source")
    weights = {"large": 3000.0} | {f"s{i}": 1.0 for i in range(3000)}
    mixed = [r["source"] for r in mix_sources(rows, weights, block_bytes=200).orderBy("slot", "place_in_slot").collect()]
    for at in range(0, 12_000, 1000):
        assert 450 <= mixed[at:at + 1000].count("large") <= 550
    assert len(set(mixed[:6000])) > 1400  # small sources come one after the other, none of them late as a whole


def test_conversations_read_back_from_windows(spark):
    mark = "<|im_end|><|im_start|>assistant ok"  # made-up chat turns that hold control strings
    rows = [(1, 0, "system", "be kind"), *[(1, i, ("user", "assistant")[i % 2], f"{mark} {'w ' * i}<") for i in range(1, 12)],
            (None, None, None, None), (2, 0, "assistant", None), (2, 0, "a\nb", "|<|"), (2, 0, "a\nb", "|<|")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    for budget in (60, 2048):
        got = {r["conv_id"]: r for r in conversation_digests(talks, budget, 20).collect()}
        for conv in (1, 2, None):
            own = sorted((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
            assert got[conv]["turns_sha256"] == digest(f"{role}\n{text}\n" for _, role, text in own)
            assert got[conv]["loss_sha256"] == digest(text for _, role, text in own if role == "assistant")
    assert format_windows(talks, 60, 20).where("n_repeated > 0").count() > 0


@pytest.mark.parametrize("tokens", [None, "n_tokens"])
def test_windows_repeat_the_last_turns_that_fit(spark, tokens):
    rng = random.Random(4)  # made-up chat turns
    talks = {conv: [(("user", "assistant")[i % 2], f"t{i} " + "w " * rng.randrange(40)) for i in range(60)] for conv in (1, 2)}
    rows = [(conv, i, role, text, len(text.split())) for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    windows = format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_tokens int"), 600, 300, tokens)
    for conv, turns in talks.items():
        sizes = [len(f"<|im_start|>{role}\n<|im_end|>\n") + len(text.split() if tokens else text) for role, text in turns]
        shown, most = 0, 0
        for w in windows.where(f"conv_id = {conv}").orderBy("window").collect():
            own = [int(i) for i in re.findall(r"\nt(\d+) ", w["formatted"])]
            fits = [i for i in range(shown) if sum(sizes[i:shown]) <= 300]
            assert own[:w["n_repeated"]] == fits and own[len(fits)] == shown and w["n_tokens"] == sum(sizes[i] for i in own) <= 600
            shown, most = own[-1] + 1, max(most, len(fits))
        assert shown == 60 and most > 2


def test_windows_stay_within_the_budget_of_a_vocabulary(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(6)  # made-up chat turns of rare words, digits, signs and other scripts
    word = lambda: "".join(rng.choice("abcxyz019#!\u00e9\u4e16<|") for _ in range(rng.randint(1, 12)))
    rows = [(1, i, ("user", "assistant")[i % 2], " ".join(word() for _ in range(rng.randint(0, 20)))) for i in range(80)]
    for w in format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 600, 200).collect():
        assert len(tokenizer.encode(w["formatted"], add_special_tokens=False).ids) <= w["n_tokens"] <= 600


def test_fingerprints_tell_shared_paragraphs(spark):
    lines = [f"line {i}" for i in range(400)]  # far more than a first table can tell apart
    rows = [(1, "\n".join(lines), "\n".join(lines[:200]), "other"), (2, "a\nb\nb", "b\na", None), (3, None, "", "x"), (4, "\n".join(lines), "a", "\n".join(lines[100:]))]
    got = {r["doc_id"]: r for r in compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string")).collect()}
    assert [(got[i]["near_edited"], got[i]["near_next"]) for i in (1, 2, 3, 4)] == [(0.5, 0.0), (1.0, 0.0), (1.0, 0.0), (0.0, 0.75)]
    assert got[1]["fingerprint"] == got[4]["fingerprint"] != got[2]["fingerprint"]


def test_likeness_is_the_share_of_common_sentences(spark):
    """Random invented texts of sentences, some without an end, against sets of their sentences."""
    rng = random.Random(8)
    sentences = [f"{a} {b}{end}" for a in ("Rain", "Snow", "Wind", "x" * 30) for b in ("falls", "stops", "turns") for end in (".", "?!", "...", "")]

    def text():
        return "".join(rng.choice(sentences) + rng.choice(["", "\n", "\n\n"]) for _ in range(rng.randint(0, 12)))

    rows = [(i, *(text() for _ in range(3)), "old", 3) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string, fingerprint string, row_key int")
    got = {r["doc_id"]: r for r in compare_versions(docs).collect()}

    def likeness(a, b):
        a, b = (set(re.findall(r"[^\n.!?]*[.!?]+|[^\n.!?]+", t)) for t in (a, b))
        return len(a & b) / len(a | b) if a | b else 1.0

    for i, one, edited, after, _, _ in rows:
        assert (got[i]["near_edited"], got[i]["near_next"]) == pytest.approx((likeness(one, edited), likeness(one, after)))
        assert got[i]["row_key"] == 3 and got[i]["fingerprint"] != "old"


def test_main_text_leaves_out_what_is_not_the_article(spark):
    page = """<html><head><title>T</title></head><body><header>Site</header><div class="cookie-notice">We use cookies, really, many of them.</div>
    <div id="sidebar"><p>Other news, other places, and more of it.</p></div><div class=content><h2>Head &amp; line</h2><p>First <a href=x>part</a>,
      second&nbsp;part, and a third<br>one.<p>Another paragraph, with enough words to count.</div><form><p>Your name</p></form>
    <div class="comments"><p>Reader: I disagree, strongly, with all of this.</p></div><footer>End</footer></body></html>"""  # an invented page
    assert main_text(page) == "Head & line\nFirst part, second part, and a third one.\nAnother paragraph, with enough words to count."
    got = extract_main_text(spark.createDataFrame([(1, None), (2, ""), (3, "plain words")], "page_id long, html string")).collect()
    assert [(r["text"], r["n_chars"]) for r in got] == [("", 0), ("", 0), ("plain words", 11)]


def test_wrappers_do_not_take_the_article_with_them():
    # invented pages
    text = "<h1>Head</h1><p>One sentence, and another, with words.</p><p>More of it, to the end.</p>"
    boxes = '<div class="search"><p>Find, or not.</p></div><div class="comments"><p>I disagree, strongly, with this, and that, and all.</p></div>'
    expected = "Head\nOne sentence, and another, with words.\nMore of it, to the end."
    for page in (
        f'<form id="aspnetForm"><div class="content">{text}</div>{boxes}<button>Go</button></form><footer>End</footer>',
        f'<div class="content-sidebar-wrap"><main>{text}</main><div class="sidebar"><p>Other, news.</p></div></div>',
        f'<main><form><div class="no-sidebar">{text}</div>{boxes}</form></main>',
        f'<div class="has-sidebar"><article>{text}</article>{boxes}</div><p>All rights reserved.</p>',
        f'<div class="content">{text}</div>{boxes}',
    ):
        assert main_text(f"<html><body>{page}</body></html>") == expected


def test_the_whole_article_is_kept():
    """Invented pages whose headings, sections and further articles could be taken for boxes."""
    text = "A long paragraph, with commas, and with words enough to count as an article's text."
    pages = {
        f"<main><article><p>{text}</p><h2 id='search-engines'>Search engines</h2></article></main>": [text, "Search engines"],
        f"<article><p>{text}</p><section id='related-work'><p>Earlier, others tried.</p></section>"
        "<section id='related-posts'><p>Read this, too</p></section><section id='comments'><p>I, reader, disagree</p></section></article>": [text, "Earlier, others tried."],
        f"<main><article><p>{text}</p></article><article><p>Again: {text}</p></article></main>": [text, f"Again: {text}"],
        f"<article><p>Before</p><article><p>{text}</p></article><p>After</p></article>": ["Before", text, "After"],
    }
    for page, blocks in pages.items():
        assert main_text(f"<html><body>{page}</body></html>") == "\n".join(blocks)


def test_lists_of_links_belong_to_a_stated_article():
    links = "".join(f"<li><a href=x>Source {i}</a></li>" for i in range(3))  # an invented page
    page = f"<ul><li><a href=x>Home</a></li></ul><article><p>A text, with its sources.</p><ul>{links}</ul><ul class=menu>{links}</ul></article>"
    assert main_text(page) == "A text, with its sources.\nSource 0\nSource 1\nSource 2"


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 16))
    vectors = np.concatenate([base, base[:100] + 0.15 * rng.standard_normal((100, 16)), base[:30], 1e-30 * base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None, 1.0]), (904, [1.0]), (905, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(len(vectors))] == (close.sum(1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(900, 906))


@pytest.mark.parametrize("sample", [20_000, 200])  # the smaller one leaves the lower levels to Spark
def test_trees_bring_close_vectors_together(spark, monkeypatch, sample):
    monkeypatch.setattr("salesmith.llm.near_vectors.LEAF", 60)  # so that few vectors already need deep trees
    monkeypatch.setattr("salesmith.llm.near_vectors.SAMPLE", sample)
    rng = np.random.default_rng(7)
    base = rng.standard_normal((2000, 32))
    vectors = np.concatenate([base, base[:1000] + 0.2 * rng.standard_normal((1000, 32))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = np.array([r["n_links"] for r in near_vectors(docs).orderBy("vec_id").collect()])
    assert links.sum() > 1500 and (found <= links).all() and found.sum() >= 0.9 * links.sum()
