"""Vector, URL and archive operators on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from functools import cache

import numpy as np
import pytest
from pyarrow import fs

from orderlake.llm import embeddings, urls, warc


@pytest.mark.parametrize("per_list, members", [(2000, 4096), (10, 8)])
def test_vector_links_equal_all_pairs(spark, monkeypatch, per_list, members):
    monkeypatch.setattr(embeddings, "MEMBERS", members)
    monkeypatch.setattr(embeddings, "VISITORS", 4 * members)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    rows = []
    for k in range(240):
        vector = centres[k % 12] + rng.normal(size=16) * rng.choice([0.05, 0.3, 1.0])
        rows.append((k * 3, [float(x) for x in vector], int(k % 12 > 8)))
    rows += [(1000 + k, rows[5][1], rows[5][2]) for k in range(30)] + [(1100, [x * 4 for x in rows[5][1]], rows[5][2])]
    rows += [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0), (2004, rows[5][1], None),
             (2005, [], 0), (2006, [1.0, 2.0], 0), (2007, [1.0, 2.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93, per_list).collect()}
    usable = [r for r in rows if r[0] < 2000 or r[0] > 2005]
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    find = lambda x: x if root[x] == x else find(root[x])
    for i, (a, x, label) in enumerate(usable):
        for b, y, other in usable[:i]:
            if label == other and len(x) == len(y) and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    assert got == {i: (links[i], find(i)) for i in links}


@pytest.mark.parametrize("per_list", [20, 2])
def test_probed_lists_hold_nearly_all_linked_vectors(monkeypatch, per_list):
    monkeypatch.setattr(embeddings, "CENTROIDS", 64)
    rng = np.random.default_rng(2)
    first = rng.normal(size=(1500, 32))
    rows = embeddings._unit(np.concatenate([first, first + 0.3 * rng.normal(size=first.shape)]))
    index = embeddings._fitted(rows[:2000], len(rows) // per_list, 0.93, 0.99)
    assert len(index.coarse) == 2  # more lists than one part's centroids can name
    near = embeddings._nearest(rows, index.coarse, index.probes)
    linked = np.argwhere(rows @ rows.T >= 0.93)
    linked = linked[linked[:, 0] != linked[:, 1]]
    assert len(linked) > 1000 and (near[linked[:, 0]] == near[linked[:, 1], :1]).any(1).mean() >= 0.95
    # Nearest first, by distance to the whole centre.
    far = np.linalg.norm(rows[:50, None] - index.centre(near[:50]), axis=2)
    assert (np.diff(far, axis=1) >= -1e-9).all()


def test_no_vectors(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_url_parts_and_rules(spark):
    rows = [("https://A.Example.ORG/en/12?x#y", "a.example.org", "/en/12", "example.org/en/1"), ("http://org/", "org", "/", "org/"),
            ("http://xorg/", "xorg", "/", None), ("http://a.com?q=/fr/", "a.com", "", None), ("ftp://a.com/fr/://b", "a.com", "/fr/://b", "com/fr/"),
            ("no scheme/fr/", "", "", None), (None, "", "", None), ("http://a.com#/fr/", "a.com", "", None), ("://b.org/\n/x", "b.org", "/\n/x", "org/")]
    pages = spark.createDataFrame([(k, r[0], "clash") for k, r in enumerate(rows)] + [(0, rows[0][0], "again")], "page_id int, url string, host string")
    got = urls.judge_urls(pages.select("page_id", "url"), ["org/", "com/fr/"], ["example.org/en/1"]).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "") for r in got) == sorted([(k, *r[1:3], r[3] or "") for k, r in enumerate(rows)] + [(0, *rows[0][1:])])
    assert {r.verdict for r in got if r.rule == "org/"} == {"allow"} and {r.verdict for r in got if r.rule == "example.org/en/1"} == {"block"}


def test_url_models_follow_what_rules_decided(spark):
    rng = random.Random(1)
    name = lambda letters: "".join(rng.choices(letters, k=12))
    rows = [(k, f"http://x.{'good' if k % 2 else 'bad'}/{name('abcd' if k % 2 else 'wxyz')}") for k in range(400)]
    rows += [(k, f"http://x.net/{name('abcd' if k % 2 else 'wxyz')}") for k in range(400, 440)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), ["good/"], ["bad/"]).where("rule is null").collect()
    assert len(got) == 40 and all((r.verdict == "allow") == (r.page_id % 2 == 1) for r in got)
    assert urls.judge_urls(spark.createDataFrame([], "page_id int, url string"), ["good/"], ["bad/"]).count() == 0


def test_urls_that_differ_in_a_digit_or_query_are_told_apart(spark):
    rows = [(k, f"http://a.{'good' if k % 2 else 'bad'}/{k // 2}/{7 if k % 2 else 3}?from={'feed' if k % 2 else 'spam'}") for k in range(200)]
    rows += [(900, "http://a.net/5/7"), (901, "http://a.net/5/3"), (902, "http://a.net/?from=feed"), (903, "http://a.net/?from=spam"),
             (904, "http://a.net/" + "x/3" * 3000), (905, None), (905, None)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), ["good/"], ["bad/"]).collect()
    score = {r.page_id: r.score for r in got}
    assert len(got) == len(rows) and score[900] > score[901] and score[902] > score[903]


def test_letters_of_urls_are_not_shuffled_one_by_one(spark, monkeypatch):
    plans, write = {}, urls.Scratch.write

    def noted(self, frame, label):
        plans[label] = frame._jdf.queryExecution().executedPlan().toString()
        return write(self, frame, label)

    monkeypatch.setattr(urls.Scratch, "write", noted)
    rows = [(k, f"http://a.{'good' if k % 2 else 'bad'}/{k % 7}") for k in range(50)]
    assert urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), ["good/"], ["bad/"]).count() == 50
    # Below the explosion into letters, URLs are shuffled; above it, no exchange.
    assert "Generate" not in plans["scored"] and plans["scores"].index("Exchange") > plans["scores"].index("Generate")


def test_url_scores_equal_a_count_of_all_contexts(spark):
    rng = random.Random(3)
    rows = [(k, f"h://{'g' if k % 3 else 'b'}/{''.join(rng.choices('ab1', k=rng.randrange(9)))}") for k in range(60)] + [(60, "h://c/ab1ab1"), (61, "")]
    got = {r.page_id: r.score for r in urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), ["g/"], ["b/"]).collect()}
    text = {k: urls.START + u + urls.END for k, u in rows}
    learnt = [(text[k], "/g/" in u) for k, u in rows if ("/g/" in u or "/b/" in u) and zlib.crc32(u.encode()) % 5]
    lengths = [1, 2, 3, 4, 5, 6, 12, 24]

    def seen(gram: str, kind: bool) -> int:
        return sum(t[k - len(gram):k] == gram for t, good in learnt if good == kind for k in range(max(2, len(gram)), len(t) + 1))

    def followed(context: str, kind: bool) -> int:
        n = len(context) + 1
        return sum(t[k - n:k - 1] == context for t, good in learnt if good == kind for k in range(max(2, n), len(t) + 1))

    @cache
    def chance(gram: str, kind: bool) -> float:
        shorter = [n for n in lengths if n < len(gram)]
        less = chance(gram[-shorter[-1]:], kind) if shorter else urls.UNSEEN
        return (seen(gram, kind) + urls.PRIOR * less) / (followed(gram[:-1], kind) + urls.PRIOR)

    for k, t in text.items():
        ratios = []
        for end in range(2, len(t) + 1):
            known = [g for n in lengths if n <= end and seen(g := t[end - n:end], True) + seen(g, False) > 1]
            ratios.append(math.log(chance(known[-1], True) / chance(known[-1], False)) if known else 0.0)
        assert got[k] == pytest.approx(sum(ratios) / len(ratios), abs=1e-9)


def test_archives_give_back_every_page(spark, scratch):
    page = "<p>é</p>" * 300
    rows = [(k, f"http://a/{k} ü\r\nx", page + str(k % 5)) for k in range(40)] + [(50, None, None), (51, "u", ""), (52, "u", "small"), (53, "u", "small")]
    rows.append(rows[3])
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), scratch, frame_bytes=6000, file_bytes=2000)
    got = warc.read_archives(index).collect()
    assert len(got) == len(rows)
    html = {r[0]: r[2] or "" for r in rows}
    for r in got:
        data = html[r.page_id].encode()
        last = max(i for i, x in html.items() if x == html[r.page_id])
        revisit = len(data) >= 1000 and last != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", last) if revisit else ("response", None))
        assert r.payload == (None if revisit else html[r.page_id])
    for file, in index.select("file").distinct().collect():
        store, path = fs.FileSystem.from_uri(file)
        with store.open_input_file(path) as stream:
            frames = {(r.frame_start, r.frame_bytes) for r in index.where(index.file == file).collect()}
            assert set(warc.seek_table(stream)) == frames


def test_no_pages(spark, scratch):
    index = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert warc.read_archives(index).count() == 0
