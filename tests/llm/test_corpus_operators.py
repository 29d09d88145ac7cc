"""Near duplicates, shards, fingerprints and toxicity on small made-up tables with odd rows."""

import random
import re
import zlib

from jobmart.llm.digests import document_digests
from jobmart.llm.near_duplicates import near_duplicate_groups
from jobmart.llm.shards import shard_rows
from jobmart.llm.toxicity import fit_texts, score_toxicity
from jobmart.storage import TableStore

ODD = [(900, None), (901, ""), (902, "a b"), (903, "A  b"), (None, "no id"), (904, " \n"), (905, "w " * 50_000), (902, "a b")]


def test_near_duplicates_equal_brute_force(spark):
    random.seed(2)
    some = lambda n: random.choices([f"w{i}" for i in range(3000)], k=n)
    rows = []
    for group in range(6):
        base = some(120)
        for _ in range(12):
            words = list(base)
            for _ in range(random.randrange(6)):
                words[random.randrange(120)] = "new" + str(random.random())
            rows.append((len(rows), " ".join(words)))
    rows += ODD
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets if i is not None}
    for _ in range(12):
        for a in label:
            for b in label:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, bands int")
    got = near_duplicate_groups(docs, TableStore.for_job(spark, "test")).collect()
    want = [(i, len(sets[i]), label.get(i), i is None or label[i] == i) for i, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_shards_are_gapless_and_even(spark):
    rows = [(i * 7, f"text {i}") for i in range(500)] + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = shard_rows(docs, TableStore.for_job(spark, "test")).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    data = [(t or "").encode() for _, t in rows]
    assert sorted((r.size, r.text_crc32) for r in got) == sorted((len(d) + 8, zlib.crc32(d)) for d in data)
    again = shard_rows(docs.repartition(5), TableStore.for_job(spark, "test")).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_equal_texts_have_equal_fingerprints(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    prints = [(r.doc_id, r.fingerprint) for r in document_digests(docs).collect()]
    found = dict(prints)
    assert len(prints) == len(ODD) and found[900] == found[901] != found[902] != found[903]


def test_toxic_words_raise_the_score(spark):
    random.seed(4)
    plain = lambda: " ".join(random.choices([f"word{i}" for i in range(300)], k=60))
    toxic = [plain() + " grumblefrotz " + plain() + " snarkwibble" for _ in range(60)]
    model = fit_texts(toxic, [plain() for _ in range(120)])
    rows = [(i, plain() + " grumblefrotz snarkwibble") for i in range(20)] + [(100 + i, plain()) for i in range(20)] + ODD
    got = {r.doc_id: r.predicted for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert sum(got[i] for i in range(20)) >= 18 and sum(got[100 + i] for i in range(20)) <= 2
    assert fit_texts([], []).constant == 0


def test_a_wide_toxic_vocabulary_is_learnt():
    # The marking words are made up for the test; each stands in a few labelled texts only.
    random.seed(6)
    plain = lambda: " ".join(random.choices([f"word{i}" for i in range(300)], k=40))
    noise = lambda: "".join(random.choices("bcdfghjklmnpqrstvwxz", k=9))
    marks = [noise() for _ in range(150)]
    toxic = [" ".join([plain(), *random.sample(marks, 5), plain()]) for _ in range(400)]
    ordinary = [" ".join([plain(), *(noise() for _ in range(5)), plain()]) for _ in range(400)]
    learnt = set(fit_texts(toxic, ordinary).toxic.decode(errors="replace").split())
    assert len(learnt & set(marks)) > 130  # the others are in fewer than four of the texts that teach words
