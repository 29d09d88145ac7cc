"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Every vector's angles to some reference directions are stored.  By the triangle
inequality, they confine its angle to an anchor, and so the score, to an interval.  Rows
are sorted by angle and label, a run of neighbours shares one interval, and only runs whose
interval meets the scores wanted are multiplied.  Scores are whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from jobmart.llm.vectors import finite_vectors, matrix
from jobmart.storage import TableStore

#: Entries are multiplied by this and rounded down, which makes scores whole numbers.
UNIT = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of the positive.
LOW_PERCENT, HIGH_PERCENT = 50, 95

REFERENCES, REFERENCE_SAMPLE = 16, 4096
#: Anchors are compared in sets with about this many vector entries, each sent to all tasks.
ENTRIES_AT_ONCE = 1 << 22
ANCHOR_TILE, RUN = 2048, 256
#: Angles are trusted to this many radians.
ANGLE_ERROR = 1e-6
#: Products of shorter vectors are exact in 64-bit floating point numbers.
MAX_LENGTH = 2.0**25
_NONE = -(1 << 62)


def _angles(x: np.ndarray, length: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of each row to each direction; any will do for a row of zeros."""
    width = min(x.shape[1], directions.shape[1])
    cosine = x[:, :width] @ directions[:, :width].T / np.maximum(length, 1)[:, None]
    return np.arccos(np.clip(cosine, -1, 1))


def reference_directions(rows: DataFrame, n: int = REFERENCES, sample: int = REFERENCE_SAMPLE) -> np.ndarray:
    """Unit vectors far from each other, chosen among `sample` rows of an arbitrary but fixed order.

    They only decide how much work is saved, not what is found.
    """
    some = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()
    x = matrix(some.column(0))
    length = np.linalg.norm(x, axis=1)
    x = x[length > 0] / length[length > 0][:, None]
    chosen, nearest = [], np.full(len(x), -np.inf)
    while len(x) and len(chosen) < n and (not chosen or nearest.min() < 1 - 1e-9):
        chosen.append(x[int(np.argmin(nearest))])
        nearest = np.maximum(nearest, x @ chosen[-1])
    return np.array(chosen).reshape(len(chosen), x.shape[1])


def with_angles(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"))
            length = np.linalg.norm(x, axis=1)
            angle = _angles(x, length, directions) if len(directions) and len(x) else np.zeros((len(x), 1))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * angle.shape[1], angle.ravel())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(length), lists, pa.array(angle.argmin(axis=1), pa.int32()), pa.array(angle.min(axis=1))],
                [*batch.schema.names, "length", "angles", "nearest", "angle"],
            )

    return rows.mapInArrow(
        measure,
        "vec_id long, label long, anchor boolean, vector array<int>, length double, angles array<double>, nearest int, angle double",
    )


@dataclass
class Side:
    """Vectors to compare: anchors, or a run of rows."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    length: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, t: pa.Table | pa.RecordBatch) -> "Side":
        numbers = [t.column(c).to_numpy() for c in ("vec_id", "label", "length")]
        return cls(numbers[0], numbers[1], matrix(t.column("vector")), numbers[2], matrix(t.column("angles")))

    def part(self, rows: slice | np.ndarray) -> "Side":
        return Side(self.ids[rows], self.labels[rows], self.x[rows], self.length[rows], self.angles[rows])


def scores(a: Side, b: Side) -> np.ndarray:
    """Whole-number inner products; entries that one side lacks count as zero."""
    width = min(a.x.shape[1], b.x.shape[1])
    # All partial sums are whole and below the product of the lengths.
    kind = np.float32 if a.length.max() * b.length.max() < 1 << 24 else np.float64
    return (a.x[:, :width].astype(kind) @ b.x[:, :width].astype(kind).T).astype(np.int64)


def score_bounds(anchors: Side, run: Side) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, bounds of its scores with all rows of the run."""
    low, high = run.angles.min(axis=0) - ANGLE_ERROR, run.angles.max(axis=0) + ANGLE_ERROR
    least = np.maximum(anchors.angles - high, low - anchors.angles).max(axis=1).clip(0, np.pi)
    most = np.minimum(anchors.angles + high, 2 * np.pi - anchors.angles - low).min(axis=1).clip(0, np.pi)
    shortest, longest = run.length.min(), run.length.max()
    best, worst = np.cos(least), np.cos(most)
    upper = anchors.length * np.where(best > 0, longest, shortest) * best
    lower = anchors.length * np.where(worst > 0, shortest, longest) * worst
    slack = 1 + 1e-9 * anchors.length * longest
    return np.floor(lower - slack), np.ceil(upper + slack)


class Best:
    """The `keep` best (score, id) pairs of each group: higher scores, then smaller ids."""

    def __init__(self, groups: int, keep: int):
        self.keep = keep
        self.score = np.full((groups, keep), _NONE)
        self.id = np.zeros((groups, keep), np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(group)
        if not len(touched):
            return
        g = np.concatenate([np.repeat(touched, self.keep), group])
        s = np.concatenate([self.score[touched].ravel(), score])
        i = np.concatenate([self.id[touched].ravel(), ids])
        order = np.lexsort((i, -s, g))
        first = np.searchsorted(g[order], touched)
        chosen = order[first[:, None] + np.arange(self.keep)]
        self.score[touched], self.id[touched] = s[chosen], i[chosen]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        group, place = np.nonzero(self.score != _NONE)
        return group, self.score[group, place], self.id[group, place]


def _tiles(batches: Iterator[pa.RecordBatch], anchors: Side) -> Iterator[tuple[int, Side, Side]]:
    """Every run of rows with every tile of anchors, and the tile's first anchor."""
    for batch in batches:
        if not len(batch):
            continue
        rows = Side.of(batch)
        for start in range(0, len(rows.ids), RUN):
            run = rows.part(slice(start, start + RUN))
            for first in range(0, len(anchors.ids), ANCHOR_TILE):
                yield first, anchors.part(slice(first, first + ANCHOR_TILE)), run


def best_positives(anchors: Side, keep: int) -> Callable:
    """For the rows of a task: each anchor's best others of its label."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(anchors.ids), keep)
        for first, tile, run in _tiles(batches, anchors):
            floor = best.score[first : first + len(tile.ids), -1]
            near = np.flatnonzero(np.isin(tile.labels, run.labels) & (score_bounds(tile, run)[1] >= floor))
            if not len(near):
                continue
            some = tile.part(near)
            score = scores(some, run)
            wanted = (score >= floor[near][:, None]) & (some.labels[:, None] == run.labels) & (some.ids[:, None] != run.ids)
            a, r = np.nonzero(wanted)
            best.add(first + near[a], score[a, r], run.ids[r])
        group, score, ids = best.found()
        yield pa.RecordBatch.from_pydict({"anchor_id": anchors.ids[group], "positive_id": ids, "positive_score": score})

    return search


def best_negatives(anchors: Side, owner: np.ndarray, positive: np.ndarray, positive_score: np.ndarray,
                   low: np.ndarray, high: np.ndarray, keep: int) -> Callable:
    """For the rows of a task: the best rows of other labels within each window of scores.

    Window w belongs to anchor number `owner[w]`; windows are sorted by it.
    """
    first_window = np.searchsorted(owner, np.arange(len(anchors.ids) + 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(owner), keep)
        for first, tile, run in _tiles(batches, anchors):
            windows = np.arange(first_window[first], first_window[first + len(tile.ids)])
            at = owner[windows] - first
            floor, ceiling = np.maximum(low[windows], best.score[windows, -1]), high[windows]
            lower, upper = score_bounds(tile, run)
            one_label = run.labels[0] if (run.labels == run.labels[0]).all() else None
            meets = (floor <= ceiling) & (upper[at] >= floor) & (lower[at] <= ceiling) & (tile.labels[at] != one_label)
            windows, at, floor, ceiling = windows[meets], at[meets], floor[meets], ceiling[meets]
            if not len(windows):
                continue
            near, row = np.unique(at, return_inverse=True)
            some = tile.part(near)
            score = scores(some, run)
            score[some.labels[:, None] == run.labels] = _NONE
            mine = score[row]
            w, r = np.nonzero((mine >= floor[:, None]) & (mine <= ceiling[:, None]) & (mine != _NONE))
            best.add(windows[w], mine[w, r], run.ids[r])
        group, score, ids = best.found()
        yield pa.RecordBatch.from_pydict({
            "anchor_id": anchors.ids[owner[group]], "positive_id": positive[group], "negative_id": ids,
            "positive_score": positive_score[group], "negative_score": score,
        })

    return search


def _first(found: DataFrame, keys: list[str], score: str, tie: str, keep: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, store: TableStore, id_col: str = "vec_id",
                        label: str = "label", vector: str = "embedding", n_positives: int = POSITIVES,
                        n_negatives: int = NEGATIVES, percent: tuple[int, int] = (LOW_PERCENT, HIGH_PERCENT)) -> DataFrame:
    """For each anchor and each of its positives, the best negatives, by `rank` from 1.

    An entry x counts as floor(256*x), and a score is the inner product of two vectors.
    An anchor's positives are its `n_positives` best rows of the same label, and the
    negatives of a positive those of other labels that score within `percent` of it.
    Equal scores go by the smaller id.  A positive without negatives has no row.

    Rows without id or label, or whose vector is null, empty, not finite or longer than
    2**25 after scaling, take no part.  Of rows that share an id, only one counts, always the
    same one.  Missing entries at the end of a shorter vector count as zeros.
    """
    x = F.transform(F.col(vector), lambda e: F.floor(e.cast("double") * UNIT))
    usable = finite_vectors(rows, vector).filter(F.col(id_col).isNotNull() & F.col(label).isNotNull())
    square = F.aggregate(vector, F.lit(0.0), lambda total, e: total + F.pow(e.cast("double") * UNIT, 2.0))
    whole = usable.filter(square < MAX_LENGTH**2).select(
        F.col(id_col).cast("long").alias("vec_id"), F.xxhash64(F.col(label).cast("string")).alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), x.cast("array<int>").alias("vector"),
    )
    single = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r"))
    single = store.write(single.select("vec_id", "r.label", "r.anchor", "r.vector"), "vectors")
    # Neighbours in this order have alike angles and mostly one label; the id parts equal rows.
    order = ["label", "nearest", "angle", "vec_id"]
    index = store.write(
        with_angles(single, reference_directions(single)).repartitionByRange(*order).sortWithinPartitions(*order)
        .drop("nearest", "angle"), "index",
    )
    size = index.filter("anchor").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    sets = -(-size["n"] * (size["width"] or 0) // ENTRIES_AT_ONCE)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(max(sets, 1)))
    compared = index.drop("anchor")
    found = None
    for i in range(sets):
        anchors = Side.of(index.filter("anchor").filter(part == i).orderBy("vec_id").toArrow())
        positives = compared.mapInArrow(best_positives(anchors, n_positives), "anchor_id long, positive_id long, positive_score long")
        best = _first(positives, ["anchor_id"], "positive_score", "positive_id", n_positives).drop("rank")
        p = best.orderBy("anchor_id", F.desc("positive_score"), "positive_id").toArrow()
        score = p.column("positive_score").to_numpy()
        low, high = -(-percent[0] * score // 100), percent[1] * score // 100
        search = best_negatives(anchors, np.searchsorted(anchors.ids, p.column("anchor_id").to_numpy()),
                                p.column("positive_id").to_numpy(), score, low, high, n_negatives)
        schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
        negatives = compared.mapInArrow(search, schema)
        best = _first(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives)
        best = store.write(best, f"negatives_{i}")
        found = best if found is None else found.unionByName(best)
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if found is None:
        return rows.sparkSession.createDataFrame([], columns)
    return found.select(*[c.split()[0] for c in columns.split(", ")])
