import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmart.llm import hard_negatives
from jobmart.llm.hard_negatives import mine_hard_negatives
from jobmart.storage import TableStore

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string, vector int"


def mined(spark, rows, **options):
    df = spark.createDataFrame([(*r, "other", 7) for r in rows], SCHEMA)
    found = mine_hard_negatives(df, F.col("vec_id") % 5 == 0, TableStore.for_job(spark, "test_negatives"), **options)
    return {tuple(r) for r in found.collect()}


def plain(rows, n_positives=5, n_negatives=3):
    """Every anchor against every row, one at a time."""
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, label, x in usable:
        if a % 5:
            continue
        scored = sorted(((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in usable if i != a))
        for p, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:n_negatives]
            out |= {(a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(fit, 1)}
    return out


def made_up(n, seed=1):
    random = np.random.default_rng(seed)
    centres = random.standard_normal((6, 8))
    x = centres[random.integers(0, 6, n)] + 0.3 * random.standard_normal((n, 8)) * random.integers(0, 2, (n, 1))
    return [(i, int(random.integers(0, 3)), [float(v) for v in r / 3]) for i, r in enumerate(x)]


ODD = [(1000, None, [1.0] * 8), (1005, 1, None), (1010, 1, []), (1015, 1, [float("nan")] * 8), (1020, 1, [None, 1.0]),
       (None, 1, [1.0] * 8), (1025, 1, [float("inf")] * 8), (1030, 2, [0.0] * 8), (1035, 1, [0.5, 0.5, 0.5])]


def test_equals_a_search_of_all_rows(spark):
    rows = made_up(700) + ODD  # equal vectors with equal scores included
    expected = plain(rows)
    assert len(expected) > 300 and mined(spark, rows) == expected


def test_many_sets_of_anchors_and_other_limits(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ENTRIES_AT_ONCE", 100)
    rows = made_up(200, 2)
    assert mined(spark, rows, n_positives=2, n_negatives=4) == plain(rows, 2, 4)


def test_repeated_rows_count_once_and_empty_tables_give_none(spark):
    rows = made_up(150, 4)
    assert mined(spark, rows + rows[:50]) == plain(rows)
    assert mined(spark, []) == set() == mined(spark, ODD[:3])


@pytest.mark.parametrize("seed", range(5))
def test_bounds_hold_for_every_pair(seed):
    random = np.random.default_rng(seed)
    x = np.rint(random.standard_normal((300, 6)) * random.choice([1, 300, 1e6], (300, 1)))
    length = np.linalg.norm(x, axis=1)
    directions = np.vstack([x[:3] / length[:3, None], np.eye(6)[:2]])
    side = hard_negatives.Side(np.arange(300), np.zeros(300), x, length, hard_negatives._angles(x, length, directions))
    for start in range(0, 300, 20):
        run = side.part(slice(start, start + 20))
        low, high = hard_negatives.score_bounds(side, run)
        score = hard_negatives.scores(side, run)
        assert (low <= score.min(axis=1)).all() and (score.max(axis=1) <= high).all()
