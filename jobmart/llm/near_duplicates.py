"""Near-duplicate documents by circulant MinHash, confirmed by exact Jaccard similarity.

A document is the set of its runs of five words.  Two permutations give all
signature coordinates: the first scatters the shingles over the ring of 32-bit
numbers, the second is applied after a circular shift by k for coordinate k, and
the minimum over the set is kept.  Bands of coordinates put similar documents into
common buckets, and documents of a bucket are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from jobmart.llm.byteruns import LOWER_CASE, WHITE_SPACE, mix, run_hashes, text_blocks, word_hashes, words
from jobmart.llm.components import connected_components
from jobmart.operators.membership import set_apart
from jobmart.sources.tables import read_table
from jobmart.storage import TableStore

SHINGLE_WORDS = 5
#: Linked at 100 * intersection >= MIN_PERCENT * union, unless the caller sets another limit.
MIN_PERCENT = 85
#: 16 bands of 4 coordinates: a pair at similarity 0.85 misses every band once in 130,000 cases.
BANDS, BAND_ROWS = 16, 4

#: A tile of the comparison holds at most about twice this many documents or shingles.
TILE_DOCUMENTS, TILE_SHINGLES = 1024, 2_000_000
_HASH_BITS = np.uint64(48)
_COLUMNS_AT_ONCE = 4096

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>"


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, the distinct shingles of all of them, sorted
    within each text, and the bounds of each text's share."""
    for first, stop, data, offsets in text_blocks(texts):
        starts, ends, bounds = words(data, offsets, WHITE_SPACE)
        hashes = word_hashes(data, starts, ends, LOWER_CASE)
        runs = run_hashes(hashes, SHINGLE_WORDS)
        sizes = np.diff(bounds)
        owner = np.repeat(np.arange(stop - first), sizes)
        whole = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
        own_run = owner[: len(runs)] == owner[SHINGLE_WORDS - 1 :] if len(runs) else np.zeros(0, bool)
        short = [mix(run_hashes(hashes[bounds[d] : bounds[d + 1]], int(sizes[d])) + np.uint64(sizes[d])) for d in whole]
        values = np.concatenate([runs[own_run], *short]) >> (np.uint64(64) - _HASH_BITS)
        owners = np.concatenate([owner[: len(runs)][own_run], whole]).astype(np.uint64)
        if stop - first < 1 << 16:
            packed = np.unique(values | owners << _HASH_BITS)
            owners, values = packed >> _HASH_BITS, packed & ((np.uint64(1) << _HASH_BITS) - np.uint64(1))
        else:
            order = np.lexsort((values, owners))
            owners, values = owners[order], values[order]
            new = np.ones(len(values), bool)
            new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
            owners, values = owners[new], values[new]
        yield first, values, np.searchsorted(owners, np.arange(stop - first + 1, dtype=np.uint64))


def signatures(values: np.ndarray, begins: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash: a row of `coordinates` minima for each non-empty set."""
    scattered = (mix(values) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begins), coordinates), np.uint32)
    x, y = np.empty_like(scattered), np.empty_like(scattered)
    for k in range(coordinates):
        np.add(scattered, np.uint32(k), out=x)  # the circular shift
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(x, np.uint32(shift), out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        np.right_shift(x, np.uint32(16), out=y)
        np.bitwise_xor(x, y, out=x)
        out[:, k] = np.minimum.reduceat(x, begins)
    return out


def _sketch(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = len(batch)
        sizes, sums, xors = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        bands = np.zeros((n, n_bands), np.uint64)
        for first, values, bounds in shingle_sets(batch.column(1)):
            count = np.diff(bounds)
            filled = np.flatnonzero(count)
            sizes[first : first + len(count)] = count
            if not len(filled):
                continue
            begins, mixed = bounds[filled], mix(values + np.uint64(1))
            sums[first + filled] = np.add.reduceat(mixed, begins)
            xors[first + filled] = np.bitwise_xor.reduceat(mix(mixed), begins)
            rows = signatures(values, begins, n_bands * BAND_ROWS).reshape(-1, n_bands, BAND_ROWS).astype(np.uint64)
            key = np.arange(n_bands, dtype=np.uint64)[None, :]
            for r in range(BAND_ROWS):
                key = mix((key << np.uint64(7)) + key + rows[:, :, r] + np.uint64(1))
            bands[first + filled] = key
        lists = pa.ListArray.from_arrays(
            pa.array(np.arange(n + 1, dtype=np.int32) * n_bands), pa.array(bands.reshape(-1).view(np.int64))
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(sums.view(np.int64)), pa.array(xors.view(np.int64)), lists],
            ["doc_id", "n_shingles", "set_sum", "set_xor", "bands"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, values, bounds in shingle_sets(batch.column(1)):
            sets = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            same = [batch.column(i).slice(first, len(sets)) for i in (0, 2)]
            yield pa.RecordBatch.from_arrays([*same, pa.array(sets, pa.binary())], ["doc_id", "groups", "shingles"])


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each on the right."""
    shared = np.zeros((len(left), len(right)), np.float32)
    a, b = np.concatenate(left), np.concatenate(right)
    row_a = np.repeat(np.arange(len(left)), [len(x) for x in left])
    row_b = np.repeat(np.arange(len(right)), [len(x) for x in right])
    both = np.intersect1d(a, b)
    in_a, in_b = np.isin(a, both), np.isin(b, both)
    col_a, col_b = np.searchsorted(both, a[in_a]), np.searchsorted(both, b[in_b])
    row_a, row_b = row_a[in_a], row_b[in_b]
    order_a, order_b = np.argsort(col_a, kind="stable"), np.argsort(col_b, kind="stable")
    col_a, row_a, col_b, row_b = col_a[order_a], row_a[order_a], col_b[order_b], row_b[order_b]
    for low in range(0, len(both), _COLUMNS_AT_ONCE):
        high = min(low + _COLUMNS_AT_ONCE, len(both))
        x, y = np.zeros((len(left), high - low), np.float32), np.zeros((len(right), high - low), np.float32)
        i, j = np.searchsorted(col_a, (low, high)), np.searchsorted(col_b, (low, high))
        x[row_a[i[0] : i[1]], col_a[i[0] : i[1]] - low] = 1
        y[row_b[j[0] : j[1]], col_b[j[0] : j[1]] - low] = 1
        shared += x @ y.T
    return shared


def _lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    label = np.arange(n)
    while True:
        old = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == old).all():
            return label


def _link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Links of one tile as a star for each group of documents that it connects."""
    ids = tile.column("doc_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, block = ids[order], tile.column("block").to_numpy()[order]
    binary = tile.column("shingles").combine_chunks()
    sets = [np.frombuffer(binary[int(i)].as_buffer(), np.uint64) for i in order]
    size = np.array([len(x) for x in sets])
    row, column = tile.column("row")[0].as_py(), tile.column("col")[0].as_py()
    left, right = np.flatnonzero(block == row), np.flatnonzero(block == column)
    a = b = np.zeros(0, np.int64)
    if len(left) and len(right):
        shared = common_shingles([sets[i] for i in left], [sets[i] for i in right])
        union = size[left][:, None] + size[right][None, :] - shared
        i, j = np.nonzero(100 * shared.astype(np.float64) >= min_percent * union)
        a, b = left[i], right[j]
    label = _lowest_reachable(len(ids), a, b)
    linked = np.flatnonzero(label != np.arange(len(ids)))
    return pa.table({"a": ids[linked], "b": ids[label[linked]]})


def _same_set() -> list[str]:
    return ["set_sum", "set_xor", "n_shingles"]


def near_duplicate_groups(docs: DataFrame, store: TableStore, id_col: str = "doc_id", text_col: str = "text",
                          min_percent: int = MIN_PERCENT, n_bands: int = BANDS) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles`, `component_id`, `kept`.

    Documents whose shingle sets have a Jaccard similarity of at least `min_percent`
    are linked; a lower limit needs more bands to find its pairs.  `component_id` is the smallest id reachable over links and `kept` marks
    the document that carries it.  Letters A-Z count as lower case, words end at
    white space, and a text of fewer than five words is one shingle.  A null or empty
    text has no shingles and is linked with nothing.  A row without an id has no
    component and is kept; rows that repeat an id get the same component.  Other
    columns are not read.

    Documents with equal sets are represented by the first of them from the start.
    Each bucket joins the group of its smallest document; groups are compared in
    tiles of bounded size, so a group of any size spreads over many tasks.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = store.write(rows.mapInArrow(lambda batches: _sketch(batches, n_bands), SKETCH_SCHEMA), "sketches")
    named = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = named.groupBy(*_same_set()).agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"))
    classes = store.write(classes, "classes")

    placed = classes.select("first_id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(F.min("first_id").alias("hub"), F.count("*").alias("size"))
    together = (
        placed.join(buckets.filter("size > 1"), "bucket")
        .groupBy("hub", F.col("first_id").alias("doc_id")).agg(F.max("n_shingles").alias("n_shingles"))
    )
    together = store.write(together, "together")

    blocks = together.groupBy("hub").agg(
        F.ceil(F.greatest(F.count("*") / TILE_DOCUMENTS, F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("blocks")
    )
    # Texts meet a document's groups, one for each band at most, so that its set is only sent to the tiles.
    groups = together.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    groups = store.write(groups.groupBy("doc_id").agg(F.collect_list(F.struct("hub", "blocks", "block")).alias("groups")), "groups")
    maybe, _ = set_apart(rows, groups, ["doc_id"], store, "groups_filter")
    sets = maybe.join(groups, "doc_id").select("doc_id", "text", "groups").mapInArrow(
        _full_sets, "doc_id long, groups array<struct<hub: long, blocks: int, block: int>>, shingles binary"
    )
    edges = (
        sets.select("doc_id", "shingles", F.inline("groups"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("hub", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("col"),
                "block", "doc_id", "shingles")
        .groupBy("hub", "row", "col")
        .applyInArrow(lambda tile: _link_tile(tile, min_percent), "a long, b long")
    )
    parents = connected_components(edges, store)
    found = classes.join(parents, F.col("first_id") == F.col("node"), "left").select(
        *_same_set(), F.coalesce("parent", "first_id").alias("component_id")
    )
    component: Column = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.join(found, _same_set(), "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in the `documents` table, one row per document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), TableStore.for_job(spark, "near_duplicates"))
