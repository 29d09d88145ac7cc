import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st

from jobmart.llm import byte_pairs
from jobmart.llm.byte_pairs import SPLIT_PATTERN, BytePairs, read_ranks, token_digests


@pytest.fixture(scope="module")
def coder():
    return BytePairs(read_ranks())


@pytest.fixture(scope="module")
def public(coder):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


def ids_of(coder, texts):
    return [ids[a:b].tolist() for ids, bounds, _ in coder.encode(pa.array(texts)) for a, b in zip(bounds[:-1], bounds[1:])]


# Made-up texts: runs of one letter, mixed scripts, long words, white space and control characters.
ODD = [
    "", " ", "a", "aaaa aaaaaaaaa", "x" * 5000, "ab" * 3000, "Straße  übergrößen\n\n\tÉté naïve 1234567 it's we'll",
    "абвгд " * 40, "日本語のテキスト🙂🙂🙂 é", "<|endoftext|>", "\x00\x01\r\n   end ", "thththththathatthhathath" * 50,
    "-=-=-=-=====---===-" * 30, "a\x1c\x1d b\x1f\x85 c\xa0 d", "x² ½ Ⅷ ٣٤ 12", "__init__ _a_1 e\u0301a\u0300_!_", "ª º ʰ ー々",
]


def test_ids_equal_the_public_encoder(coder, public):
    got = ids_of(coder, ODD)
    for text, ids in zip(ODD, got, strict=True):
        assert ids == public.encode_ordinary(text), text[:40]
        assert coder.decode(ids) == text.encode()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("abehilrtsvtmd  .''é1\n_²\x1c\u0301🙂"), max_size=60), max_size=5))
def test_random_texts_equal_the_public_encoder(coder, public, texts):
    assert ids_of(coder, texts) == [public.encode_ordinary(t) for t in texts]


def test_lower_rank_that_appears_during_a_merge_goes_first():
    # Ranks made up so that merging "ab" gives a neighbour pair of lower rank.
    import base64

    ranks = {bytes([b]): 1000 + b for b in range(256)} | {b"abc": 1, b"ab": 5, b"abcab": 0, b"ca": 7, b"bab": 3}
    lines = b"\n".join(base64.b64encode(t) + b" " + str(r).encode() for t, r in ranks.items())
    own = BytePairs(lines)
    plain = tiktoken.Encoding("tiny", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("abcabcab", "ababcabab", "cabcabcabcabbab", "abababab", "aabcbabcab"):
        assert ids_of(own, [text]) == [plain.encode_ordinary(text)], text


def test_rows_with_odd_values_and_clashing_columns(spark, coder, public, monkeypatch):
    monkeypatch.setattr(byte_pairs, "LONG_TEXT", 1000)
    rows = [(i, t, -1) for i, t in enumerate(ODD)] + [(None, "no id", 0), (3, None, 0), (3, "aaaa aaaaaaaaa", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(repr, token_digests(docs, read_ranks()).collect()))
    want = []
    for i, text, _ in rows:
        ids = public.encode_ordinary(text or "")
        of = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), (text or "").encode())]
        want.append(f"Row(doc_id={i}, n_tokens={len(ids)}, ids_sha256={of[0]!r}, decoded_sha256={of[1]!r})")
    assert got == sorted(want)
    assert token_digests(docs.limit(0), read_ranks()).count() == 0
