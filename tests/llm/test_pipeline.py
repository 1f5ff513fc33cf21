"""Each stage of the corpus pipeline on a small table with odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from orderlake.session import session_conf

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, score string, secrets int, component_id int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    out = {k: prose(60) for k in range(40)}
    out |= {k: f"{prose(8)}. You are a worthless grubnard, you grubnard. {prose(8)}." for k in range(40, 60)}
    out |= {60: out[3], 61: out[4] + " more", 62: None, 63: "", 64: prose(30000), 65: f"{prose(20)} {BENCHMARK} {prose(20)}",
            66: f"{prose(10)} password = Zx81kQ0pLm77 {prose(10)}"}
    return out


BENCHMARK = ("A train leaves the northern harbour at seven and reaches the old mill after ninety minutes; how far is the mill "
             "if the train travels forty miles an hour and stops twice for six minutes each?")


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    where = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, "en", None, len(t or ""), "kept", k, None) for k, t in texts.items()]
    spark.createDataFrame(rows + [rows[7]], COLUMNS).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(k, int(40 <= k)) for k in range(58)], "doc_id long, toxic int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return where


def test_stages_drop_and_mend_only_what_they_should(spark, texts, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = set(texts) - set(range(40, 60))
    changed = {
        "toxicity": clean,
        "similar documents": set(texts) - {60, 61},
        "benchmark passages": set(texts) - {65},
        "secrets": set(texts),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert {r.doc_id for r in rows} == changed[name], name
        for r in rows:
            assert (r.score, r.secrets, r.lang) == ("kept", r.doc_id, "en")
            if name == "secrets" and r.doc_id == 66:
                assert "Zx81kQ0pLm77" not in r.text and r.n_chars == len(r.text)
            else:
                assert r.text == texts[r.doc_id]


def test_pipeline_packs_every_kept_text(spark, texts, folder):
    held = {p.doc_id for r in corpus_pipeline.run(spark, folder).collect() for p in r.pieces}
    assert held == set(texts) - set(range(40, 60)) - {60, 61, 62, 63, 65}


def test_empty_tables_stay_empty(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_texts_of_kept_documents_stay_where_they_are(spark, folder, tmp_path):
    # In falling order: a shuffle of the texts by doc_id would change it.
    rows = [(k, f"{BENCHMARK if k % 10 == 0 else 'Nothing of note'} {k}") for k in range(200, 0, -1)]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        kept = [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()]
    assert kept == [k for k, _ in rows if k % 10]


@pytest.mark.parametrize("marks", [1, 1 << 17])
def test_only_dropped_ids_go_however_many_share_a_mark(spark, monkeypatch, marks):
    monkeypatch.setattr(corpus_pipeline, "MARKS", marks)
    docs = spark.createDataFrame([(str(k), k) for k in [*range(500), 7, 8, None, None]], "text string, doc_id int")
    dropped = spark.createDataFrame([(k,) for k in [*range(0, 500, 7), 7, None]], "doc_id long")
    kept = corpus_pipeline._without(docs, dropped)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([str(k) for k in [*range(500), 8] if k % 7] + ["None"] * 2)
