"""Short fingerprints of texts that stay close when a text is edited.

Every three neighbouring bytes are hashed to one of 256 buckets.  The fingerprint
holds, for each bucket, the quartile of its count among all buckets, and the text's
length on a logarithmic scale.  Fingerprints are compared without the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from jobmart.llm.byteruns import text_blocks

BUCKETS = 256
#: The expected sum of quartile differences between two independent fingerprints.
UNRELATED = 1.25 * BUCKETS
#: How much one step of length (a tenth) adds to the difference.
LENGTH_WEIGHT = 1.0


def bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed byte triplets for each text, whose end counts as two zero bytes."""
    counts = np.zeros((len(offsets) - 1, BUCKETS), np.int64)
    second, third = np.zeros(len(data), np.uint32), np.zeros(len(data), np.uint32)
    second[:-1], third[:-2] = data[1:], data[2:]
    begins, ends = offsets[:-1], offsets[1:]
    second[ends[ends > begins] - 1] = 0
    third[ends[ends > begins] - 1] = 0
    third[ends[ends > begins + 1] - 2] = 0
    code = (data.astype(np.uint32) | second << np.uint32(8) | third << np.uint32(16)) + np.uint32(1)
    bucket = (code * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
    for i, (a, b) in enumerate(zip(begins, ends, strict=True)):
        counts[i] = np.bincount(bucket[a:b], minlength=BUCKETS)
    return counts


def digest_texts(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text as hex: two digits of length, then two bits a bucket."""
    out: list[str] = []
    for _, _, data, offsets in text_blocks(texts):
        counts = bucket_counts(data, offsets)
        ranked = np.sort(counts, axis=1)
        level = np.zeros(counts.shape, np.uint8)
        for quartile in (1, 2, 3):
            level += counts > ranked[:, [quartile * BUCKETS // 4 - 1]]
        packed = level[:, 0::4] | level[:, 1::4] << 2 | level[:, 2::4] << 4 | level[:, 3::4] << 6
        length = np.minimum(np.round(np.log1p(np.diff(offsets)) / np.log(1.1)), 255).astype(np.uint8)
        out += [row.tobytes().hex() for row in np.concatenate([length[:, None], packed], axis=1)]
    return pa.array(out, pa.string())


def likeness_of(a: pa.Array, b: pa.Array) -> pa.Array:
    """From 0 (unrelated) to 1 (equal fingerprints); null where either is null."""
    if not len(a):
        return pa.array([], pa.float64())
    missing = np.asarray(a.is_null()) | np.asarray(b.is_null())
    blank = "00" * (1 + BUCKETS // 4)
    x, y = (
        np.frombuffer(bytes.fromhex("".join(v.fill_null(blank).to_pylist())), np.uint8).reshape(len(v), -1).astype(np.int16)
        for v in (a, b)
    )
    apart = sum(np.abs((x[:, 1:] >> s & 3) - (y[:, 1:] >> s & 3)).sum(axis=1) for s in (0, 2, 4, 6))
    apart = apart + LENGTH_WEIGHT * np.abs(x[:, 0] - y[:, 0])
    return pa.array(np.maximum(0.0, 1 - apart / UNRELATED), mask=missing)


def with_digests(df: DataFrame, digests: dict[str, str]) -> DataFrame:
    """Adds a fingerprint column for each text column: `{text column: new column}`.

    Null texts count as empty.  A new column replaces an old one of its name; all
    other columns are kept.
    """
    for text, name in digests.items():
        df = df.withColumn(name, F.arrow_udf(digest_texts, "string")(F.col(text).cast("string")))
    return df


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprints are, from 0 to 1."""
    return F.arrow_udf(likeness_of, "double")(a, b)


def document_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `fingerprint` of every row; equal texts have equal fingerprints."""
    return with_digests(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text")),
                        {"_text": "fingerprint"}).drop("_text")

