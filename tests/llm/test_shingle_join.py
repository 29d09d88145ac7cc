import random
import re

import pytest

from jobmart.llm import shingle_join
from jobmart.llm.shingle_join import cheapest_boundary, n_subsets, similar_document_groups
from jobmart.storage import TableStore


def groups(spark, rows, boundary=None):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, size int, set_id string")
    return sorted(map(tuple, similar_document_groups(df, TableStore.for_job(spark, "test_join"), boundary=boundary).collect()), key=str)


def shingles(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set()


def plain(rows):
    """Components over all pairs of documents, each compared in full."""
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0:
                label = [label[i] if x == label[j] else x for x in label]
    least = {x: min(rows[i][0] for i in range(len(rows)) if label[i] == x) for x in set(label)}
    return sorted(((rows[i][0], len(sets[i]), least[label[i]]) for i in range(len(rows))), key=str)


def made_up(n, lengths, seed):
    """Made-up texts, many of them copies with a few words changed, cut off or added."""
    r = random.Random(seed)
    texts = [" ".join(str(r.randrange(500)) for _ in range(r.choice(lengths))) for _ in range(n // 4)]
    while len(texts) < n:
        w = r.choice(texts).split()
        for _ in range(r.randrange(3)):
            kind, at = r.randrange(4), r.choice([0, len(w) - 1, r.randrange(len(w))])
            w = w[:-1] if kind == 0 and len(w) > 1 else w + [str(r.randrange(500))] if kind == 1 else w[:at] + ["Q"] + w[at + 1 :] if kind == 2 else w
        texts.append(" ".join(w).upper() if r.randrange(5) == 0 else " ".join(w))
    return [(i * 3 % n + 1000 * (i % 2), t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("boundary", [None, 0, 12, 20])
def test_small_sets_equal_all_pairs(spark, boundary):
    rows = made_up(300, range(1, 26), 1)
    expected = plain(rows)
    assert len({c for _, _, c in expected}) < 250
    assert groups(spark, rows, boundary) == expected


def test_large_sets_in_small_tiles_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "COMPARED_AT_ONCE", 5)
    rows = made_up(240, [30, 60, 61, 200], 2)
    assert groups(spark, rows) == plain(rows)


def test_odd_rows(spark):
    text = "one two three four five six"
    rows = [(5, text), (4, None), (3, ""), (2, " \t\n"), (9, text), (8, "one"), (7, "ONE"), (6, "One two"), (1, "é É")]
    assert groups(spark, rows) == plain(rows)
    assert groups(spark, [*rows, (None, text)]) == sorted([*plain(rows), (None, 3, None)], key=str)
    assert groups(spark, rows + rows[:1]) == sorted([*plain(rows), (5, 3, 5)], key=str)
    assert groups(spark, []) == [] and groups(spark, [(1, None)]) == [(1, 0, 1)]


def test_the_boundary_follows_the_cost():
    assert [n_subsets(s) for s in (1, 6, 7, 13, 14)] == [1, 1, 8, 14, 106]
    assert cheapest_boundary({7: 10, 8: 10}, {}) == 0
    assert cheapest_boundary({7: 10, 8: 10, 14: 10}, {7: 70, 8: 200, 14: 900}) == 8


def test_a_long_list_is_dealt_out_and_each_pair_meets_once(spark):
    members = spark.range(200).selectExpr("7L AS shingle", "id AS set_id", "50L AS size", "id % 10 = 0 AS linked", "0.2D AS distance", "4L AS parts")
    pairs = shingle_join._pairs_in_lists(members).select("part", "a", "b").collect()
    met = [tuple(sorted((p["a"], p["b"]))) for p in pairs]
    assert len(met) == len(set(met)) and set(met) == {(a, b) for b in range(200) for a in range(b) if a % 10 or b % 10}
    share = [sum(p["part"] == part for p in pairs) / len(pairs) for part in range(4)]
    assert 0.1 < min(share) and max(share) < 0.4
