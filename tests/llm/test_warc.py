import hashlib
import io
import uuid

from jobmart.llm import warc
from jobmart.session import run_folder


def expected(rows):
    """Plain restatement of which page is stored and which ones refer to it."""
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if p is not None and (h or "") == (html or "")]
        stored = max(same, default=None)
        revisit = len(data) >= 1000 and page is not None and page < stored
        out.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                    stored if revisit else None))
    return sorted(out, key=repr)


def test_pages_come_back_from_their_archives(spark):
    # Made-up pages: copies, short copies, nulls, a repeated row, header-like text and line breaks in a url.
    long = "<p>é</p>" * 300
    rows = [
        (1, "http://a.example/x", long), (2, "http://b.example/", long), (7, None, long), (3, "http://c.example/\r\nX: 1", "short"),
        (4, "u", "short"), (5, "", None), (6, "u", ""), (8, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40),
        (9, "u", "x" * 200_000), (None, "u", long), (4, "u", "short"), (10, "u", "y" * 999), (11, "u", "y" * 999), (12, "u", "z" * 1000), (13, "u", "z" * 1000),
    ]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, record_type string")
    uri = f"{run_folder(spark, 'warc-test')}/a"
    warc.archive_pages(pages.repartition(3), uri)
    assert sorted((tuple(r) for r in warc.archived_pages(spark, uri).collect()), key=repr) == expected(rows)

    empty = f"{run_folder(spark, 'warc-test')}/{uuid.uuid4().hex}"
    warc.archive_pages(pages.limit(0), empty)
    assert warc.archived_pages(spark, empty).count() == 0


def test_excluded_records_are_skipped_unread():
    blank = dict.fromkeys(warc.HEADER_OF) | {"payload_length": None}
    rows = [blank | {"record_type": t, "record_id": f"<{i}>", "payload": b"data" * i} for i, t in enumerate(["response", "metadata", "response"])]

    class Watched(io.BytesIO):
        taken = 0

        def read(self, n=-1):
            got = super().read(n)
            Watched.taken += len(got)
            return got

    data = b"".join(warc.record_bytes(r, "2024-01-01T00:00:00Z") for r in rows)
    found = list(warc.read_records(Watched(data), {"record_type": {"response"}, "record_id": {"<2>"}}))
    assert [r["payload"] for r in found] == [b"data" * 2]
    assert Watched.taken < 150  # one block only


def test_filters_on_headers_reach_the_reader(spark):
    reader = warc.WarcReader("file:///nowhere")
    rest = list(reader.pushFilters([warc.EqualTo(("record_type",), "response"), warc.EqualTo(("payload_length",), 3)]))
    assert reader.wanted == {"record_type": {"response"}} and len(rest) == 1


def record(page, declared):
    """A made-up crawled response whose HTTP header declares some length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {declared}\r\n\r\n<p>{page}</p>".encode()
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{page}>\r\nContent-Type: application/http\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def test_archives_in_subfolders_with_odd_lengths(spark, tmp_path):
    for name, page, declared in (("a.warc", 1, "8"), ("2024/01/b.warc", 2, "8, 8"), ("2024/c.warc", 3, ""), ("_writing-1/d.warc", 4, "8"),
                                 ("2024/_tmp/e.warc", 5, "8"), ("2024/notes.txt", 6, "8"), ("2024/f.warc", 7, "\u0663")):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(record(page, declared))
    warc.register_warc(spark)
    got = spark.read.format("warc").load(tmp_path.as_uri()).collect()
    assert sorted((r.record_id, r.payload_length, bytes(r.payload)) for r in got) == [
        (f"<{p}>", 8, f"<p>{p}</p>".encode()) for p in (1, 2, 3, 7)]
