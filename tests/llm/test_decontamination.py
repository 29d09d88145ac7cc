import hashlib
import random
import re

from jobmart.llm.decontamination import find_contamination
from jobmart.storage import TableStore


def words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def by_hand(docs, items):
    """Plain restatement: every window of every item, looked up in every document."""
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(13, len(v))
            windows = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if v else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= {item_id} - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(map(repr, out))


def test_passages_are_found_as_by_hand(spark):
    # Made-up texts of few words, so that passages overlap, repeat and nearly match.
    random.seed(5)
    some = lambda n: " ".join(random.choices(["Öl", "the", "OF", "a1", "x", "été", "9"], k=n))
    items = [(i, some(random.choice([13, 14, 20, 40]))) for i in range(12)]
    items += [(20, "two words"), (21, "lone"), (22, ""), (23, None), (2, items[2][1]), (None, some(15)), (24, items[0][1].upper())]
    docs = [(100 + i, some(5) + "; " + items[i % 12][1].replace(" ", ", ") + "\n" + some(60 * (i % 3))) for i in range(14)]
    docs += [(1, None), (2, ""), (3, "...!"), (4, "lone"), (5, "it is TWO-words"), (None, items[3][1]), (6, items[3][1] * 1),
             (6, some(12)), (7, " ".join(items[5][1].split()[:12])), (8, some(3000) + " " + items[6][1]), (9, items[-2][1])]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_contamination(table, bench, TableStore.for_job(spark, "test")).collect()
    assert sorted(repr(tuple(r)) for r in got) == by_hand(docs, items)

    none = find_contamination(table, bench.limit(0), TableStore.for_job(spark, "test")).collect()
    assert len(none) == len(docs) and not any(r.n_hit for r in none)
    assert find_contamination(table.limit(0), bench, TableStore.for_job(spark, "test")).count() == 0
