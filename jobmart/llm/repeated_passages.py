"""Removing passages that an earlier document already has.

Every document is cut into blocks of seven words, which are indexed, and every run of
seven words of every document is looked up in the index.  A repeated passage of thirteen
words holds a whole block wherever the blocks begin, so both of its copies are hit.  Hits
are then extended: the thirteen-word windows around them are compared exactly, and windows
that touch make up the longest repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from jobmart.llm.byteruns import WHITE_SPACE, mix, run_hashes, text_blocks, word_hashes, words
from jobmart.sources.tables import read_table
from jobmart.storage import TableStore

PASSAGE_WORDS = 13
#: The longest block of which a passage holds a whole one at any offset.
BLOCK_WORDS = (PASSAGE_WORDS + 1) // 2
#: Runs are looked up in so many passes (a power of two), each over its share of the
#: hashes, which bounds the disk that a pass takes.
PASSES = 4

_PAIRS = "hash long, doc_id long"


def _runs(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that lie within one text: their hashes, their texts, and the numbers of their first words."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    runs = run_hashes(hashes, length)
    at = np.flatnonzero(text[: len(runs)] == text[length - 1 :]) if len(runs) else np.zeros(0, np.int64)
    return runs[at], text[at], at


def _word_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
    for first, stop, data, offsets in text_blocks(batch.column("text")):
        starts, ends, bounds = words(data, offsets, WHITE_SPACE)
        yield first, stop, data, starts, ends, bounds, word_hashes(data, starts, ends)


def _in_text(runs: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One value for a run and the text that it is in."""
    return mix(runs + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _listed_for(runs: np.ndarray, text: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each run is in the list of its own text."""
    listed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).view(np.uint64)
    return np.isin(_in_text(runs, text), _in_text(listed, pc.list_parent_indices(lists).to_numpy()))


def _pairs(runs: np.ndarray, text: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """Runs with the ids of their documents; a run that a text repeats goes out once."""
    _, once = np.unique(_in_text(runs, text), return_index=True)
    return pa.RecordBatch.from_arrays([pa.array(runs[once].view(np.int64)), pa.array(ids[text[once]])], ["hash", "doc_id"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every seventh run of each text, so that they do not overlap."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for first, stop, _, _, _, bounds, hashes in _word_blocks(batch):
            runs, text, at = _runs(hashes, bounds, BLOCK_WORDS)
            take = (at - bounds[text]) % BLOCK_WORDS == 0
            yield _pairs(runs[take], text[take], ids[first:stop])


def _rolling_runs(part: int):
    """Every run of seven words whose hash belongs to the given pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, stop, _, _, _, bounds, hashes in _word_blocks(batch):
                runs, text, _ = _runs(hashes, bounds, BLOCK_WORDS)
                take = runs & np.uint64(PASSES - 1) == part
                yield _pairs(runs[take], text[take], ids[first:stop])

    return run


def _windows_with_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The thirteen-word windows of each text that hold a run which was hit."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for first, stop, _, _, _, bounds, hashes in _word_blocks(batch):
            runs, text, at = _runs(hashes, bounds, BLOCK_WORDS)
            hit = np.zeros(len(hashes) + 1, np.int64)
            hit[at + 1] = _listed_for(runs, text, batch.column("hashes").slice(first, stop - first))
            before = np.cumsum(hit)
            windows, text, at = _runs(hashes, bounds, PASSAGE_WORDS)
            take = before[at + PASSAGE_WORDS - BLOCK_WORDS + 1] > before[at]
            yield _pairs(windows[take], text[take], ids[first:stop])


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for first, stop, data, starts, ends, bounds, hashes in _word_blocks(batch):
            windows, text, at = _runs(hashes, bounds, PASSAGE_WORDS)
            at = at[_listed_for(windows, text, batch.column("hashes").slice(first, stop - first))]
            change = np.zeros(len(hashes) + 1, np.int64)
            change[at] += 1
            change[at + PASSAGE_WORDS] -= 1
            kept = np.cumsum(change)[:-1] == 0
            raw = data.tobytes()
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                edges = np.flatnonzero(np.diff(kept[a:b], prepend=False, append=False)) + a
                left = []
                for i, j in edges.reshape(-1, 2).tolist():
                    left += raw[starts[i] : ends[j - 1]].split()  # bytes split at the same white space
                rest = b" ".join(left)
                rows.append((b - a, b - a - len(left), hashlib.sha256(rest).hexdigest(), rest))
        columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )


def _listed(pairs: DataFrame) -> DataFrame:
    """The hashes of each document in one array, which is no longer than the document."""
    return pairs.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))


def remove_repeats(docs: DataFrame, store: TableStore, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `doc_id`, `n_words`, `n_removed`, `kept_sha256`, `kept_text`.

    Words end at white space and are compared as they are.  A word goes if it is in a
    window of thirteen words that also starts in a document with a smaller id; windows are
    judged on the texts as given.  The kept words are joined by single spaces.

    Null and empty texts have no words.  A row without an id has no place in the order: it
    loses nothing and takes nothing.  Rows that repeat an id count as one document.  Other
    columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    named = rows.filter("doc_id is not null")
    index = store.write(
        named.mapInArrow(_blocks, _PAIRS).groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")), "index"
    )
    hits = None
    for part in range(PASSES):
        runs = named.mapInArrow(_rolling_runs(part), _PAIRS)
        share = index.filter(F.pmod("hash", F.lit(PASSES)) == part)
        found = runs.join(share, "hash").filter("low < doc_id or high > doc_id").select(*runs.columns)
        found = store.write(found, f"hits_{part}")
        hits = found if hits is None else hits.unionByName(found)

    windows = store.write(named.join(_listed(hits), "doc_id").mapInArrow(_windows_with_hits, _PAIRS), "windows")
    firsts = windows.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    later = store.write(windows.join(firsts, "hash").filter("doc_id > low").select("hash", "doc_id"), "later")
    return rows.join(_listed(later), "doc_id", "left").mapInArrow(
        _keep_rest, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each of the `documents` without passages that earlier ones have."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeats(docs, TableStore.for_job(spark, "document_repeats")).drop("kept_text")
