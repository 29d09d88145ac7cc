import hashlib
import random
import re

from jobmart.llm.repeated_passages import remove_repeats
from jobmart.storage import TableStore


def by_hand(rows):
    """Plain restatement: every window of every document in a dictionary."""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    first = {}
    for i, t in rows:
        w = split(t)
        for k in range(len(w) - 12):
            if i is not None:
                key = tuple(w[k : k + 13])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, t in rows:
        w, gone = split(t), set()
        for k in range(len(w) - 12):
            if i is not None and first[tuple(w[k : k + 13])] < i:
                gone |= set(range(k, k + 13))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return sorted(map(repr, out))


def test_repeats_are_removed_as_by_hand(spark):
    # Made-up texts that share passages of 12 to 40 words at all offsets.
    random.seed(11)
    some = lambda n: " ".join(random.choices([f"w{i}" for i in range(400)] + ["é", "A b"], k=n))
    shared = [some(n) for n in (12, 13, 14, 20, 40)]
    rows = [(i, some(i % 17) + "\n" + shared[i % 5] + "\t " + some(30) + " " + shared[(i * 3) % 5]) for i in range(40, 0, -1)]
    rows += [(100, rows[0][1]), (101, rows[0][1]), (102, None), (103, ""), (104, "a b"), (105, "a b"), (None, shared[4]), (-5, shared[3]),
             (106, "the " * 3000), (107, "the " * 20), (108, some(5000) + " " + shared[2] + " " + some(5))]
    docs = spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, hash binary")
    got = remove_repeats(docs, TableStore.for_job(spark, "test")).collect()
    assert sorted(repr(tuple(r)) for r in got) == by_hand(rows)
    assert remove_repeats(docs.limit(0), TableStore.for_job(spark, "test")).count() == 0
