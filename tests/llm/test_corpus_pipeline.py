"""Each stage of the corpus pipeline on made-up documents in two invented languages."""

import random

import pytest

import corpus_pipeline

LETTERS = {"aa": "abcde", "bb": "jklmn"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)

    def text(lang, n):
        return " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(6)) for _ in range(n))

    passage = text("aa", 60)
    rows = [(i, text(lang := ("aa", "bb")[i % 2], 80), lang, f"site {i % 3}") for i in range(60)]
    rows += [(60 + i, f"{text('aa', 40)} {passage} {text('aa', 30)}", "aa", "site 0") for i in range(3)]
    rows += [(70, rows[0][1], "aa", None), (71, rows[1][1] + " jjjjjj", "bb", "site 1"), (72, passage, None, "site 2")]
    rows += [(80, None, "aa", "site 0"), (81, "", "bb", "site 1"), (82, "12 + 3!", None, "site 2")]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def test_every_stage_decides_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "tested")
        kept[name] = {r["doc_id"]: r for r in docs.collect()} if name != "packing" else docs.collect()
        assert name == "packing" or docs.columns[:len(columns)] == columns
    ids = {name: set(rows) for name, rows in kept.items() if name != "packing"}
    everything = {*range(63), 70, 71, 72}
    assert ids["language"] == everything and kept["language"][72]["lang"] == "aa"
    assert ids["near copies"] == everything - {70, 71}
    # the passage stays where it comes first, and document 72 held nothing else
    assert ids["repeated passages"] == ids["mixing"] == everything - {70, 71, 72}
    cut = kept["repeated passages"]
    assert [len(cut[i]["text"].split()) for i in (0, 60, 61, 62)] == [80, 130, 70, 70]
    assert all(r["n_chars"] == len(r["text"]) for r in cut.values())
    assert len({(r["slot"], r["place_in_slot"]) for r in kept["mixing"].values()}) == 63
    assert {p["doc_id"] for p in kept["packing"]} == ids["mixing"]


def test_the_run_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {p["doc_id"] for p in packed} == set(range(63))
    assert max(p["offset"] + p["length"] for p in packed) <= 2048
