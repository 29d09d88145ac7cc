import re

from jobmart.llm.url_filter import RULES, judge_pages
from jobmart.storage import TableStore


def by_hand(url):
    """Plain restatement of host, path and the longest fitting rule."""
    url = url or ""
    host = path = ""
    if "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(r), r, v) for v, r in RULES
            if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules_and_models(spark):
    # Made-up addresses: the models should learn that paths with "casino" are blocked.
    rows = [f"http://s{i}.example.org/es/casino-{i}" for i in range(60)] + [f"http://s{i}.example.org/news/{i}" for i in range(60)]
    unseen = [f"http://q{i}.example.net/casino-{i}" for i in range(10)] + [f"http://q{i}.example.net/news/{i}" for i in range(10)]
    odd = [None, "", "no scheme", "http://", "HTTP://ORG/", "http://É.ORG/Ü", "http://org", "http://a.org?x=http://b.com/de/", "x\n://notorg/",
           "http://example.org/en/17", "http://xexample.org/en/17", "http://example.org/en/2#/es/", "://com/fr/" + "a" * 20000, "http://com/fr"]
    urls = rows + unseen + odd + odd[:4]
    pages = spark.createDataFrame([(None if i == 3 else i % 150, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge_pages(pages, TableStore.for_job(spark, "test")).collect()
    assert len(got) == len(urls)
    want = [(None if i == 3 else i % 150, *by_hand(u)[:3]) for i, u in enumerate(urls)]
    assert sorted(repr((r.page_id, r.host, r.path, r.rule)) for r in got) == sorted(map(repr, want))
    for r in got:
        assert r.verdict in ("allow", "block")
        assert r.rule is None or r.verdict == dict((b, a) for a, b in RULES)[r.rule]
        if "example.net" in r.host:
            assert r.verdict == ("block" if "casino" in r.path else "allow"), r
    assert judge_pages(pages.limit(0), TableStore.for_job(spark, "test")).count() == 0


def test_addresses_that_differ_in_case_are_judged_apart(spark):
    # Made-up addresses: a rule fits com/fr/ but not com/FR/, which the models should allow.
    urls = [f"http://s{i}.example.org/es/casino-{i}" for i in range(60)] + [f"http://s{i}.com/fr/news/{i}" for i in range(60)]
    urls += [f"http://s{i}.com/FR/news/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_pages(pages, TableStore.for_job(spark, "test")).collect()}
    assert all(got[i].verdict == "allow" and got[i].rule is None and got[i].score is not None for i in range(120, 180))
    assert all(got[i].rule and got[i].score is None for i in range(120))
