"""Text operators against plain Python on small tables; all texts and credentials here are made up."""

from __future__ import annotations

import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import decontaminate, jaccard, packing, secret_scan, substrings, tokens, toxicity
from orderlake.llm.arrays import Words, text_bytes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Texts with shared passages, near and exact copies, odd white space, none at all, and a very long one."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 7)))
    passages = [[word() for _ in range(n)] for n in (5, 8, 20, 30)]
    out = []
    for k in range(60):
        words = [word() for _ in range(rng.randint(0, 40))]
        for passage in rng.sample(passages, rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = passage
        out.append(" ".join(words))
    base = [word() for _ in range(80)]
    for k in range(20):
        near = base[:]
        near[rng.randrange(80)] = word()
        out.append(" ".join(near).upper() if k % 3 == 0 else "\t".join(near))
    out += [out[3], out[3], "", None, "  \n ", "one", "ONE", "one two", " ".join(base * 300)]
    return [(k * 2, text, "clash", k) for k, text in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns that operators make themselves must not get in their way.
    return spark.createDataFrame(texts, "doc_id long, text string, shard string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.mark.parametrize("group", [1 << 20, 100])
def test_repeated_passages_equal_a_scan_in_order(docs, texts, group):
    got = {r.doc_id: r for r in substrings.remove_repeated_passages(docs, 6, suffixes_per_group=group).collect()}
    assert len(got) == len(texts)
    seen = set()
    for doc_id, text, *_ in texts:
        words = WORDS.findall(text or "")
        cut = [False] * len(words)
        for k in range(len(words) - 5):
            window = tuple(words[k:k + 6])
            if window in seen:
                cut[k:k + 6] = [True] * 6
            seen.add(window)
        row = got[doc_id]
        assert row.n_words == len(words)
        assert row.kept_text == " ".join(w for w, c in zip(words, cut) if not c)
        assert sum(s.end - s.start for s in row.repeats) == sum(cut)


def test_repeated_rows_keep_their_text_and_missing_ids_are_left_out(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id, r.kept_text) for r in substrings.remove_repeated_passages(rows).collect())
    assert got == [(1, text), (1, text), (2, "")]


def _components(texts, size, percent):
    sets = {}
    for doc_id, text, *_ in texts:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    find = lambda x: x if root[x] == x else find(root[x])
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("size, percent, group", [(3, 90, 1 << 20), (5, 80, 200), (2, 60, 200)])
def test_similar_texts_equal_all_pairs(docs, texts, size, percent, group, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)  # families are dealt out in several parts
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_texts(docs, size, percent, group).collect()}
    assert got == _components(texts, size, percent)


def test_benchmark_passages_are_found_with_edits(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [text(60), text(20), text(35) + " é", "short", None]
    changed = items[1].replace(items[1].split()[4], "xy", 1)
    rows = [(1, text(50) + items[0] + text(50)), (2, "é " + text(30) + " " + changed.upper() + text(9)), (3, text(900)), (4, None),
            (5, ""), (6, items[2]), (7, items[0][:len(items[0]) // 2 + 40])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (6, 2), (7, 0)}
    exact, near = found[1, 0], found[2, 1]
    assert rows[0][1][exact.start:exact.end] == items[0] and exact.edits == 0
    assert 0 < near.edits <= 0.08 * len(items[1])
    assert rows[1][1][near.start:near.end].lower() == changed
    split = decontaminate.find_passages(docs, benchmark, benchmark_bytes=200).collect()
    assert {(r.doc_id, r.item_id) for r in split} == set(found)


def test_short_quotes_from_the_middle_of_an_item_are_found(spark):
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))
    item = text(100)
    rows = [(at, f"{text(40)} {item[at:at + 100]} {text(40)}") for at in range(30, 400, 37)]
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                        spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [at for at, _ in rows]


def test_alignment_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(200):
        a = bytes(rng.choices(b"abc", k=rng.randint(20, 40)))
        b = bytearray(a)
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(b))
            b[at:at + rng.randint(0, 1)] = bytes(rng.choices(b"abc", k=rng.randint(0, 1)))
        before = rng.randint(0, 3)
        text = bytes(rng.choices(b"xyz", k=before)) + bytes(b) + b"zzz"
        row = [0] * (len(text) + 1)
        for k, x in enumerate(a, 1):
            last, row = row, [k]
            for j, y in enumerate(text, 1):
                row.append(min(last[j - 1] + (x != y), last[j] + 1, row[j - 1] + 1))
        found = decontaminate.aligned(a, text, 6, 0)
        assert (found[2] if found else 7) == min(min(row), 7)


def test_packing_covers_every_token_once(spark):
    rng = random.Random(1)
    lengths = [(k, rng.choice([1, 5, 700, 2048, 3000, 8192, 20000, rng.randint(1, 5000)])) for k in range(400)]
    rows = spark.createDataFrame(lengths + [(900, 0), (901, None), (None, 5)], "doc_id long, n_tokens long")
    bins = packing.pack_sequences(rows, pieces_per_group=150).collect()
    covered = Counter()
    for b in bins:
        assert b.used == sum(p.n_tokens for p in b.pieces) <= b.capacity
        assert b.capacity == min(c for c in (2048, 4096, 8192) if c >= b.used)
        covered.update((p.doc_id, t) for p in b.pieces for t in range(p.start, p.start + p.n_tokens))
    assert covered == Counter((i, t) for i, n in lengths for t in range(n))
    assert sum(b.used for b in bins) > 0.95 * sum(b.capacity for b in bins)


@pytest.mark.parametrize("no", ["won't", "can’t", "don't", "will not", "would never"])
def test_negated_threats_weigh_nothing(no):
    model = toxicity.Model({"grubnard": 2.0}, {}, np.zeros(5))  # an insult made up for the test
    assert model.features("I will kill you.")[0] > 0 == model.features(f"I {no} kill you.")[0]
    assert model.features("You are a grubnard.")[0] > model.features(f"I {no} call you a grubnard.")[0] > 0


def test_several_sequence_lengths_cost_less_than_any_one(spark):
    rng = random.Random(6)
    rows = spark.createDataFrame([(k, rng.choice([300, 1100, 1100, 1500, 2000, rng.randint(1, 2048)])) for k in range(3000)], "doc_id long, n_tokens long")

    def packed(*capacities: int) -> Counter:
        return Counter(r.capacity for r in packing.pack_sequences(rows, capacities).select("capacity").collect())

    def cost(bins: Counter) -> float:
        return sum(n * packing.sequence_cost(c) for c, n in bins.items())

    mixed = packed(2048, 4096, 8192)
    assert len(mixed) > 1 and cost(mixed) < min(cost(packed(c)) for c in (2048, 4096, 8192))


def test_edited_counts_equal_a_fresh_count():
    count = tokens.counter(tokens.vocabulary_bytes())
    rng = random.Random(4)
    for text in ["", "a", " \n ", "It's all we'll say. " * 200, "x" * 3000, "naïve  \t text\n\n" * 150]:
        tree = tokens.build(text, count)
        assert tree[1][1] == count(text)
        for _ in range(25):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 9, 800]))
            new = rng.choice(["", " ", "\n ", "ab", "'s", " 12 x"])
            text, _ = tokens.edit(text, tree, start, end, new, count)
            assert (tree[0][1], tree[1][1]) == (len(text), count(text))


def test_masks_are_counted_without_a_full_pass(spark):
    # Made-up addresses.
    text = "word " * 4000 + "write to someone@example.org from 10.0.0.1 " + "word " * 4000
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in tokens.count_with_edits(rows, tokens.personal_data_masks).collect()}
    count = tokens.counter(tokens.vocabulary_bytes())
    assert "to <EMAIL> from <IP> " in got[1].text
    assert (got[1].n_tokens, got[1].n_tokens_after, got[1].n_edits) == (count(text), count(got[1].text), 2)
    assert got[1].encoded_again < 4000
    assert (got[2].n_tokens, got[2].text, got[3].n_tokens) == (0, None, 0)


def _secret_rows(rng: random.Random) -> list[tuple]:
    """Texts with made-up credentials, and long words that are none."""
    rows = []
    for k in range(300):
        words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(3, 22))) for _ in range(60)]
        value = "".join(rng.choices("0123456789abcdef", k=40))
        words[rng.randrange(60)] = rng.choice([f"password={value[:18]}", f'token = "{value}"', f"AKIA{value[:16].upper()}"])
        rows.append((k, "é " + " ".join(words)))
    return rows


def test_secrets_keep_plain_findings_and_add_unannounced_ones(spark):
    rng = random.Random(8)
    train = spark.createDataFrame(_secret_rows(rng), "doc_id long, text string")
    network = secret_scan.fit(train)
    value = "".join(rng.choices("0123456789abcdef", k=28))
    rows = [(1, f'é API_KEY: "{value}" and token=short, ſecret=abcdefgh1'), (2, None), (3, ""), (4, f"see {value} there"),
            (5, "just ordinarywordswithoutanysecret and plainlongerwordsagain here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.find_secrets(docs, network)
    got = {r.doc_id: [(s.kind, rows[r.doc_id - 1][1][s.start:s.end]) for s in r.secrets] for r in found.collect()}
    assert got == {1: [("assign", f'API_KEY: "{value}')], 2: [], 3: [], 4: [("model", value)], 5: []}
    masked = {r.doc_id: r.text for r in secret_scan.redacted(found).collect()}
    assert masked[4] == "see <SECRET> there" and masked[2] is None


def test_unannounced_secrets_are_found_where_no_text_announces_one(spark):
    # Made-up values among invented words.
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(3, 20))) for _ in range(60)) for _ in range(30)]
    value = "".join(rng.choices("0123456789abcdef", k=30))
    path = "config/production/service/database/primary/"
    docs = spark.createDataFrame([*enumerate(texts), (99, f"{texts[0]} {value} {texts[1]}"),
                                  (100, f"{texts[0]} {path}{value} {texts[1]}"), (101, f"{texts[0]} {path}{path} {texts[1]}")], "doc_id long, text string")
    network = secret_scan.fit(docs.where("doc_id < 99"))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(docs, network).where("doc_id >= 99").collect()}
    start = len(texts[0]) + 1
    assert ("model", start, start + 30) in found[99]
    # Late in a long run, too; the same run without it is none.
    assert ("model", start, start + len(path) + 30) in found[100]
    assert not any(s[1] == start for s in found[101])


def test_passage_search_takes_memory_for_hits_not_for_every_passage_hit():
    # Made-up texts of the benchmark's own words, so that most places hit some passage.
    rng = random.Random(13)
    words = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(60)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    items = [prose(60) for _ in range(20)]
    texts = [prose(200) for _ in range(400)] + [f"{prose(20)} {items[3]} {prose(20)}"]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    search = decontaminate._search(decontaminate.Passages(range(20), items, 200, 80, 0.08))
    tracemalloc.start()
    found = [(r["doc_id"], r["item_id"], r["edits"]) for x in search(iter([batch])) for r in x.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (400, 3, 0) in found
    assert peak < 500 * sum(map(len, texts))


def test_runs_are_found_within_each_text_and_about_as_fast_as_words():
    # Made-up codes, some at the edges of texts.
    rng = random.Random(12)
    texts = ["".join(rng.choices("aB3=. é", [9, 9, 9, 1, 0.5, 0.5, 0.5], k=rng.choice([0, 1, 16, 17, 60]))) for _ in range(3000)]
    data, offsets = text_bytes(pa.array(texts))
    want = [(at + m.start(), at + m.end()) for at, text in zip(offsets.tolist(), texts) for m in re.finditer(rb"[A-Za-z0-9+/_=-]{16,}", text.encode())]
    assert list(zip(*(x.tolist() for x in secret_scan._candidates(data, offsets)))) == want

    column = pa.array([" ".join("".join(rng.choices("aeiou", k=5)) for _ in range(500))] * 1000)

    def seconds(work):
        begun = time.process_time()
        work()
        return time.process_time() - begun

    runs = min(seconds(lambda: secret_scan._candidates(*text_bytes(column))) for _ in range(3))
    assert runs < 4 * min(seconds(lambda: Words.of(column)) for _ in range(3))


def test_secrets_are_learnt_from_every_candidate_of_every_text(spark, monkeypatch):
    # Made-up codes: ten candidates in each of 5,000 texts, the last one announced.
    rng = random.Random(10)
    code = lambda letters: "".join(rng.choices(letters, k=20))
    rows = [(k, " ".join([code("aeioulmnrst") for _ in range(9)] + [f"password={code('0123456789abcdef')}"])) for k in range(5000)]
    seen = []

    def counted(ask, *args):
        seen.append(sum(ask(secret_scan._Block.counts)))

    monkeypatch.setattr(secret_scan, "_learnt", counted)
    monkeypatch.setattr(secret_scan, "BLOCK", 20000)
    secret_scan.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    others, secrets = seen[0].sum(0)
    # Each text: nine others and a made-up one; its finding with and without its announcement, and a made-up value.
    assert (others, secrets) == (50000, 15000)


def test_blocks_of_examples_train_one_network():
    # Made-up codes: those of secrets have higher numbers.
    rng = np.random.default_rng(4)
    wanted = rng.random(4000) < 0.3
    codes = (rng.integers(1, 40, (4000, 76)) + 20 * wanted[:, None]).astype(np.uint8)
    blocks = [secret_scan._Block(k, codes[k::4], wanted[k::4], np.arange(1000) % 5 == 0) for k in range(4)]
    network = secret_scan._learnt(lambda work: [work(x) for x in blocks], 0.95, 10)
    assert ((network.probabilities(codes) >= 0.5) == wanted).mean() > 0.99


def test_threshold_keeps_the_recall_asked_for_where_secrets_look_like_others():
    # Made-up codes that say nothing of the label, one in ten a secret.
    rng = np.random.default_rng(3)
    codes, wanted, held = rng.integers(1, 60, (1000, 30)), rng.random(1000) < 0.1, np.arange(1000) % 2 == 0
    network = secret_scan._trained(codes, wanted, held, min_recall=0.95, rounds=2)
    assert (network.probabilities(codes[held & wanted]) >= network.threshold).mean() >= 0.95


def test_toxicity_learns_insults_and_reads_their_context(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for k in range(600):
        words = ["".join(rng.choices("aeioulmnrst", k=5)) for _ in range(30)]
        if toxic := k % 4 == 0:
            for _ in range(2):
                words[rng.randrange(30)] = rng.choice(["blockhead", "nitwit"])
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels + [(7, None, None), (None, 1, None)], "doc_id long, toxic int, text string").where("doc_id % 5 <> 0 or doc_id is null")
    model = toxicity.fit(docs, known)
    held_out = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in toxicity.score_texts(docs, model).where("doc_id % 5 = 0").collect()]
    assert sum(held_out) >= 0.97 * len(held_out)
    plain, negated = model.features("you are a nitwit")[0], model.features("you are not a nitwit")[0]
    reported = model.features("he said you are a nitwit")[0]
    assert plain > reported > negated > 0
    assert 0 <= model.score(None) == model.score("") < 0.5


def test_empty_tables(no_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert toxicity.score_texts(no_docs, toxicity.fit(no_docs, labels)).count() == 0
    assert secret_scan.fit(no_docs) is None
    for result in (substrings.remove_repeated_passages(no_docs), jaccard.similar_texts(no_docs), tokens.count_tokens(no_docs),
                   decontaminate.find_passages(no_docs, benchmark), packing.pack_sequences(tokens.count_tokens(no_docs)),
                   secret_scan.find_secrets(no_docs, None)):
        assert result.count() == 0


def test_toxicity_learns_stems_whatever_their_endings(spark):
    # Made-up texts: the insult is a stem that takes a new ending each time; clean texts have it once at most.
    endings = ["a", "bo", "cu", "di", "fe", "gol", "hum", "jit"]
    rows = []
    for k in range(120):
        words = [f"word{chr(97 + (k + n) % 26)}" for n in range(40)]
        toxic = k % 4 == 0
        for n in range(3 if toxic else k % 2):
            words[5 * n + 3] = "zonk" + endings[(k // 4 + 3 * n) % 8]
        rows.append((k, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id % 5 <> 0"))
    assert "zonk" in model.stems
    scores = toxicity.score_texts(docs, model).where("doc_id % 5 = 0").collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scores)
    assert model.score("you zonkwa and zonkter and zonkil") > 0.5 > model.score(None)
