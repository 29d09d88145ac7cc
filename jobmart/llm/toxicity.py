"""Toxic text by compression distance: which of two zstandard dictionaries shortens a text more.

Both dictionaries hold common ordinary words.  One adds words that mark ordinary
texts, the other words that mark toxic ones, as many bytes of each.  Every window of
a text is compressed with both, and the differences in length, over all windows, are
turned into a probability by thresholds and weights that are fitted on labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from jobmart.sources.tables import read_table

#: At most so many labelled texts of each kind are used to fit the model, none over MAX_CHARS.
TOXIC_TEXTS, ORDINARY_TEXTS, MAX_CHARS = 2000, 6000, 200_000
#: Bytes of a window, and of the common words that both dictionaries hold.
WINDOW, COMMON_BYTES = 64, 8000
#: Bytes of the words that mark a class.  Larger sizes follow until all words that mark toxic
#: texts are in; the size that tells the classes apart best is taken.
MARKED_BYTES = (130, 200, 300)
#: A word marks a class if it is in so many of its texts, and so many times as common there.
MIN_TEXTS, MIN_ODDS = 4, 8.0
#: Share of the sample that teaches the words; the rest fits thresholds and weights.
WORD_SHARE = 0.6

SAVED_BYTES = (1, 2, 3, 4, 5, 6, 8, 10)


def _marking_words(own: Counter, n_own: int, other: Counter, n_other: int, odds: float, most: float = math.inf) -> bytes:
    """The words that tell one class most clearly, without those that mostly repeat
    the letters of better ones; the best stand last, where references are shortest."""
    found = []
    for word, count in own.items():
        ratio = count / n_own / ((other[word] + 0.5) / n_other)
        if count >= MIN_TEXTS and ratio >= odds:
            found.append((-count * math.log(ratio), word))
    seen: set[str] = set()
    chosen: list[str] = []
    size = 0
    for _, word in sorted(found):
        parts = {word[i : i + 4] for i in range(max(1, len(word) - 3))}
        if len(parts) > 1 and 2 * len(parts - seen) <= len(parts):
            continue
        seen |= parts
        chosen.append(word)
        size += len(word.encode()) + 1
        if size > most:
            break
    return " ".join(reversed(chosen)).encode()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    reach = max(14, len(dictionary).bit_length())  # so that matches are found in all of the dictionary
    settings = zstandard.ZstdCompressionParameters(
        window_log=max(17, reach + 1), hash_log=reach, chain_log=reach, search_log=3, min_match=5, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


class Windows:
    """Measures texts by how much better the toxic dictionary compresses their windows."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = _compressor(ordinary).compress, _compressor(toxic).compress

    def features(self, text: str) -> np.ndarray:
        data, a, b = text.lower().encode(), self.ordinary, self.toxic
        cuts = [data[i : i + WINDOW] for i in range(0, len(data), WINDOW)]
        saved = np.array([len(a(x)) - len(b(x)) for x in cuts] or [0], float)
        best = np.sort(saved)[::-1]
        return np.array([
            *((saved >= k).mean() for k in SAVED_BYTES), best[0] / 8, best[:3].mean() / 8, saved.mean(),
            (saved < 0).mean(), 1 / math.sqrt(len(saved)),
        ])


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    #: The score of every text where the labelled texts are all of one kind, or none.
    constant: float | None = None

    def probability(self, features: np.ndarray) -> np.ndarray:
        z = self.weights[0] + (features - self.center) / self.scale @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, steps: int = 40) -> np.ndarray:
    x = np.c_[np.ones(len(x)), x]
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(ridge), slope)
    return w


def fit_texts(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Builds the dictionaries from one part of the texts and the weights from the other."""
    if len(toxic) < 2 or len(ordinary) < 2:
        return ToxicityModel(b"", b"", np.zeros(1), np.ones(1), np.zeros(2), len(toxic) / max(1, len(toxic + ordinary)))
    cut, ordinary_cut = max(1, int(WORD_SHARE * len(toxic))), max(1, int(WORD_SHARE * len(ordinary)))
    in_toxic, in_ordinary = Counter(), Counter()
    for texts, count in ((toxic[:cut], in_toxic), (ordinary[:ordinary_cut], in_ordinary)):
        for text in texts:
            count.update(set(text.lower().split()))
    common = " ".join(sorted((w for w, k in in_ordinary.items() if k >= 3), key=lambda w: (in_ordinary[w], w)))
    shared = common.encode()[-COMMON_BYTES:]
    y = np.r_[np.ones(len(toxic) - cut), np.zeros(len(ordinary) - ordinary_cut)]
    sizes, full = list(MARKED_BYTES), len(_marking_words(in_toxic, cut, in_ordinary, ordinary_cut, MIN_ODDS))
    while sizes[-1] < full:
        sizes.append(min(2 * sizes[-1], full))
    models = []
    for most in sizes:
        dictionaries = (
            shared + b" " + _marking_words(in_ordinary, ordinary_cut, in_toxic, cut, 2.0, most),
            shared + b" " + _marking_words(in_toxic, cut, in_ordinary, ordinary_cut, MIN_ODDS, most),
        )
        windows = Windows(*dictionaries)
        x = np.array([windows.features(t) for t in toxic[cut:] + ordinary[ordinary_cut:]])
        center, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        model = ToxicityModel(*dictionaries, center, scale, _logistic((x - center) / scale, y))
        loss = -np.log(np.abs(1 - y - model.probability(x)) + 1e-9).mean()
        models.append((loss, most, model))
    return min(models, key=lambda m: m[:2])[2]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from `labels` (`doc_id`, `toxic` 0 or 1) and the `text` of these documents.

    A bounded sample is used: TOXIC_TEXTS and ORDINARY_TEXTS texts, picked by a hash of
    their ids.  Labels that are null, contradict each other or lack a text teach nothing.
    """
    marked = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("most")
    ).filter("toxic = most")
    order = [F.xxhash64(F.col("doc_id")), F.col("doc_id")]
    picked = [
        marked.filter(F.col("toxic") == kind).orderBy(*order).limit(most).select("doc_id", "toxic")
        for kind, most in ((1, TOXIC_TEXTS), (0, ORDINARY_TEXTS))
    ]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # bounded by the two limits
    rows = (
        docs.select("doc_id", "text").filter(F.length("text") <= MAX_CHARS)
        .join(sample, "doc_id").select("doc_id", "text", "toxic").collect()
    )
    rows.sort(key=lambda r: (r["doc_id"] * 2654435761 % 4294967296, r["text"]))
    return fit_texts([r["text"] for r in rows if r["toxic"]], [r["text"] for r in rows if not r["toxic"]])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `score` (0 to 1) and `predicted` (1 from 0.5 on) for every row.

    Whole texts are scored, from their bytes alone.  A null text counts as empty and an
    empty one as a single window that neither dictionary shortens.  Null and repeated
    ids are scored row by row; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(model.ordinary, model.toxic) if model.constant is None else None
        for batch in batches:
            if windows is None or not len(batch):
                score = np.full(len(batch), model.constant or 0.0)
            else:
                score = model.probability(np.array([windows.features(x.as_py() or "") for x in batch.column(1)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows whose text scores under 0.5, with all their columns."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = Windows(model.ordinary, model.toxic) if model.constant is None else None
        for texts in batches:
            if windows is None or not len(texts):
                yield pa.array(np.full(len(texts), model.constant or 0.0))
            else:
                yield pa.array(model.probability(np.array([windows.features(x.as_py() or "") for x in texts])))

    return docs.filter(F.arrow_udf(scores, "double")(F.col(text_col).cast("string")) < 0.5)


def held_out(id_col: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, never teaches the model."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all `documents`, learnt from the `labels` of those not held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.filter(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
