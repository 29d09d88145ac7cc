import random

from jobmart.llm.secret_findings import judge_findings, without_secrets
from jobmart.storage import TableStore


def test_forest_separates_secrets_from_ordinary_findings(spark):
    # All credentials, addresses and numbers here are made up for the test.
    random.seed(3)
    code = lambda n=40: "".join(random.choices("0123456789abcdef", k=n))
    rows = [(i, f'some words token = "{code()}" more words') for i in range(80)]
    rows += [(100 + i, f"see http://site{i}.example.com/page/{i} or 49{random.randrange(10**14):014d} and ordinaryword{i % 9}s") for i in range(80)]
    hidden = code()
    rows += [(200, f"the token is {hidden} ok"), (201, "chapterandverse12and34and56"), (202, None), (203, ""), (None, f'secret: "{code()}"'),
             (204, "x" * 100_000 + "1"), (200, "repeated id")]
    docs = spark.createDataFrame([(*r, "t") for r in rows], "doc_id long, text string, label string")
    ordinary = spark.createDataFrame([("chapter and verse ordinary words page some more site",), (None,)], "text string")
    judged = judge_findings(docs, ordinary, TableStore.for_job(spark, "test"))
    found = {(r.doc_id, r.value): r for r in judged.collect()}
    assert found[200, hidden].secret and found[200, hidden].label is None
    assert not found[201, "chapterandverse12and34and56"].secret
    assert sum(r.secret for k, r in found.items() if k[0] is not None and k[0] < 100) == 80
    assert not any(r.secret for k, r in found.items() if k[0] is not None and 100 <= k[0] < 200)

    clean = without_secrets(docs, judged).collect()
    assert len(clean) == len(rows) and clean[0].label == "t"
    assert not any(hidden in (r.text or "") for r in clean)
    assert sorted(r.text or "" for r in clean if r.doc_id in range(100, 200)) == sorted(t for i, t in rows if i in range(100, 200))
    assert judge_findings(docs.limit(0), ordinary, TableStore.for_job(spark, "test")).count() == 0


def test_keys_are_found_wherever_they_are_written(spark):
    # All credentials here are made up for the test.
    random.seed(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    few_digits = lambda: "".join(random.choices(letters, k=18)) + "7Q"
    mixed = lambda: "".join(random.choices(letters + "0123456789", k=24)) + "4"
    forms = [
        ("secret_key: {}", few_digits), ("postgres://user:{}@db.example.com/main", mixed), ('{{"aws_secret_access_key":"{}"}}', mixed),
        ("https://host.example.com/v1?access_token={}", mixed), ('password = "{}"', lambda: f"Tr0ubadour{random.randrange(10, 99)}"),
        ('{{"api_key":"{}","next":1}}', few_digits), ('client_secret = "{}"', lambda: "".join(random.choices(letters, k=20))),
    ]
    keys = [(form, make()) for form, make in forms for _ in range(20)]
    rows = [(i, f"some words {form.format(key)} more words") for i, (form, key) in enumerate(keys)]
    both = mixed(), mixed()
    rows.append((1000, f'{{"token":"{both[0]}","secret":"{both[1]}"}}'))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ordinary = spark.createDataFrame([("chapter and verse ordinary words page some more site main host next",)], "text string")
    judged = judge_findings(docs, ordinary, TableStore.for_job(spark, "test"))
    clean = {r.doc_id: r.text for r in without_secrets(docs, judged).collect()}
    left = [form for i, (form, key) in enumerate(keys) if key in clean[i]]
    assert len(left) <= 3, left
    assert clean[1000] == '{"token":"[secret]","secret":"[secret]"}'
    assert all(clean[i].startswith("some words ") and clean[i].endswith(" more words") for i in range(len(keys)))


def test_checksums_and_ids_are_no_secrets(spark):
    # All values here are made up for the test, in sentences that no example has.
    random.seed(11)
    hexadecimal = lambda n: "".join(random.choices("0123456789abcdef", k=n))
    mixed = lambda: "".join(random.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=32))
    uuid = lambda: "-".join(hexadecimal(n) for n in (8, 4, 4, 4, 12))
    harmless = [("This was fixed in commit {} last week.", lambda: hexadecimal(40)), ("see revision {} for details", lambda: hexadecimal(40)),
                ("The SHA-256 of the file is {} as published.", lambda: hexadecimal(64)), ("{}  release-2.tar.gz", lambda: hexadecimal(64)),
                ("md5sum gave {} for the image", lambda: hexadecimal(32)), ("Request {} timed out", uuid), ("trace-id: {} (worker 3)", uuid)]
    secret = [("my api key is {} please rotate", mixed), ('"clientSecret" : "{}",', mixed), ("curl -H 'X-Auth-Token: {}'", lambda: hexadecimal(40)),
              ("set PASSWORD={} first", mixed), ("login with secret {} today", lambda: hexadecimal(64))]
    cases = [(form, make(), kind) for kind, forms in ((False, harmless), (True, secret)) for form, make in forms for _ in range(40)]
    docs = spark.createDataFrame([(i, form.format(v)) for i, (form, v, _) in enumerate(cases)], "doc_id long, text string")
    ordinary = spark.createDataFrame([("chapter and verse ordinary words page some more site main host next file image worker",)], "text string")
    flagged = {(r.doc_id, r.value) for r in judge_findings(docs, ordinary, TableStore.for_job(spark, "test")).collect() if r.secret}
    hit = {kind: [(i, v) in flagged for i, (_, v, k) in enumerate(cases) if k == kind] for kind in (False, True)}
    assert sum(hit[False]) < 0.05 * len(hit[False]) and sum(hit[True]) >= 0.9 * len(hit[True]), (
        {f: sum((i, v) in flagged for i, (g, v, _) in enumerate(cases) if f == g) for f, _, _ in cases})
