"""Byte-level BPE: texts to token ids and back, by a rank queue over many pre-tokens at once.

A text is cut into pre-tokens by a split pattern, and inside a pre-token the
adjacent pair of lowest rank is merged until none is left.  All distinct pre-tokens
of a batch stand in one linked list of bytes.  Every merge rank has a bucket of the
positions where it applies, and a hierarchical bitmap marks the ranks with filled
buckets, so the next rank is found by its first set bit.  Entries that an earlier
merge has made stale are skipped when their bucket is emptied.  A pre-token of any
length costs time in proportion to its merges.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from jobmart.llm.byteruns import BLOCK_BYTES, text_blocks, word_hashes
from jobmart.sources.tables import read_table

#: The split pattern that belongs to the rank files; `split_texts` applies it to many texts at once.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: A longer text is tokenised in parts of about this many bytes, cut between words that are
#: sought this many bytes at a time.
LONG_TEXT, CUT_WINDOW = 1 << 21, 1 << 12
#: Texts of about this many bytes share the merging of their pre-tokens.
ENCODED_AT_ONCE = 1 << 21

_NONE = np.int64(1) << 40
SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


OTHER, LETTER, NUMBER, SPACE = range(4)


def _character_classes() -> np.ndarray:
    """The class of every character, as the split pattern sees it."""
    table = np.zeros(0x110000, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):  # without surrogates
        characters = "".join(map(chr, range(low, high)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for m in regex.finditer(pattern, characters):
                table[low + m.start() : low + m.end()] = kind
    return table


def split_texts(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens of some texts, and the first pre-token of each text.

    A pre-token is a run of characters of one class.  A single space before a run of
    another class belongs to that run; the spaces before it stand together.  An apostrophe
    at the start of a pre-token takes one of the endings s, t, m, d, re, ve and ll along.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(at)
    codes = np.zeros(n + 3, np.uint32)
    codes[:n] = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    kind = classes[codes[:n]]
    new_text = np.zeros(n + 4, bool)
    new_text[np.searchsorted(at, offsets)] = True
    begins = new_text.copy()
    begins[1:n] |= kind[1:] != kind[:-1]

    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~new_text[1:n])
    begins[last_space] = True
    begins[last_space[codes[last_space] == 0x20] + 1] = False

    quote = np.flatnonzero((codes[:n] == 0x27) & begins[:n] & ~new_text[1 : n + 1])
    one = quote[np.isin(codes[quote + 1], [ord(c) for c in "stmd"])]
    pair = codes[quote + 1].astype(np.int64) << 32 | codes[quote + 2]
    two = quote[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]) & ~new_text[quote + 2]]
    begins[one + 1] = begins[two + 1] = False
    begins[one + 2] = begins[two + 3] = True

    starts = at[np.flatnonzero(begins[:n])]
    return starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets)


def text_parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Runs of whole texts as bytes and offsets, and longer texts in parts of about LONG_TEXT bytes.

    The flag marks a part that continues the text before it.  Cuts are made before a space
    between two ASCII letters, where a pre-token begins in any case.
    """
    for _, _, data, offsets in text_blocks(texts, min(BLOCK_BYTES, LONG_TEXT)):
        start = 0
        while len(data) - start > LONG_TEXT:  # a text of that length stands alone
            aim, free = start + LONG_TEXT, np.zeros(0, np.int64)
            while not len(free) and aim < len(data):
                near = data[aim - 1 : aim + CUT_WINDOW]
                letter = (near | 0x20) - np.uint8(97) < 26
                free = np.flatnonzero((near[1:-1] == 0x20) & letter[:-2] & letter[2:])
                aim += CUT_WINDOW if not len(free) else int(free[0])
            if not len(free):
                break
            yield data[start:aim], np.array([0, aim - start]), start > 0
            start = aim
        yield data[start:], (np.array([0, len(data) - start]) if start else offsets), start > 0


def gather(flat: np.ndarray, begins: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings the items of `flat` together in `order`, and says where each one ends."""
    size = sizes[order]
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(begins[order] - (ends - size), size)], ends


class Strings:
    """Many byte strings in one array."""

    def __init__(self, strings: list[bytes]):
        self.flat = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.array([len(x) for x in strings], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes

    def join(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return gather(self.flat, self.begins, self.sizes, order)


class RankQueue:
    """Buckets of positions by rank; three levels of 64-bit words find the lowest filled one."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.low: dict[int, int] = {}
        self.middle: dict[int, int] = {}
        self.high = 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(positions)
            return
        self.buckets[rank] = [positions]
        a, b = rank >> 6, rank >> 12
        self.low[a] = self.low.get(a, 0) | 1 << (rank & 63)
        self.middle[b] = self.middle.get(b, 0) | 1 << (a & 63)
        self.high |= 1 << b

    def pop(self) -> tuple[int, np.ndarray]:
        b = (self.high & -self.high).bit_length() - 1
        word = self.middle[b]
        a = b << 6 | (word & -word).bit_length() - 1
        word = self.low[a]
        rank = a << 6 | (word & -word).bit_length() - 1
        self.low[a] = word & (word - 1)
        if not self.low[a]:
            self.middle[b] &= self.middle[b] - 1
            if not self.middle[b]:
                self.high &= self.high - 1
        bucket = self.buckets.pop(rank)
        return rank, np.unique(np.concatenate(bucket)) if len(bucket) > 1 else bucket[0]

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Files each position under its rank; positions come in ascending order."""
        real = ranks < _NONE
        ranks, positions = ranks[real], positions[real]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        begins = [0, *cuts.tolist()]
        for rank, a, b in zip(ranks[begins].tolist(), begins, [*begins[1:], len(ranks)], strict=True):
            self.push(rank, positions[a:b])


class BytePairs:
    """A vocabulary of byte strings with merge ranks; a token's id is its rank."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens, self.names = Strings(tokens), Strings([b"%d," % i for i in range(len(tokens))])
        self.classes = _character_classes()
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        keys, merged = [], []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left = self.ranks.get(token[:cut])
                right = self.ranks.get(token[cut:]) if left is not None else None
                if right is not None:
                    keys.append(left << 32 | right)
                    merged.append(rank)
        order = np.argsort(np.array(keys, np.int64))
        self.pair_keys = np.append(np.array(keys, np.int64)[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array(merged, np.int64)[order], _NONE)
        self.byte_pairs = self._pair_ranks(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)).reshape(256, 256)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << np.int64(32) | right
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens (none of them empty) in one array, and the count for each."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        ends = np.cumsum(sizes)
        n = int(ends[-1]) if len(pieces) else 0
        data = np.frombuffer(b"".join(pieces), np.uint8)
        # One entry more than bytes: the end of every piece points there and has no token.
        token = np.append(self.byte_ids[data], np.int64(1 << 30))
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1], before[ends - sizes] = n, n
        piece = np.repeat(np.arange(len(pieces)), sizes)
        rank = np.full(n + 1, _NONE)
        rank[: n - 1] = self.byte_pairs[data[:-1], data[1:]]
        rank[ends - 1] = _NONE
        alive = np.ones(n, bool)
        queue = RankQueue()
        queue.push_all(rank[:n], np.arange(n))
        while queue.high:
            merged, at = queue.pop()
            at = at[rank[at] == merged]  # skips stale entries
            if not len(at):
                continue
            if len(at) > 1:  # of overlapping pairs, as in a run of one letter, every second merges
                joined = after[at[:-1]] == at[1:]
                if joined.any():
                    index = np.arange(len(at))
                    run = np.maximum.accumulate(np.where(np.append(False, joined), 0, index))
                    at = at[(index - run) % 2 == 0]
            right = after[at]
            beyond = after[right]
            owner = piece[at]
            several = len(at) > 1 and bool((owner[1:] == owner[:-1]).any())
            if several:
                # Merges go from left to right.  One that makes a pair of lower rank is the
                # last of its piece for now; the others wait until that pair is merged.
                left_token = np.where(np.append(False, right[:-1] == before[at[1:]]), merged, token[before[at]])
                new = np.full(len(at), merged, np.int64)
                lower = (self._pair_ranks(new, token[beyond]) < merged) | (self._pair_ranks(left_token, new) < merged)
                if lower.any():
                    earlier = np.cumsum(lower) - lower
                    go = earlier == earlier[np.searchsorted(owner, owner, "left")]
                    if not go.all():
                        queue.push(merged, at[~go])
                        at, right, beyond = at[go], right[go], beyond[go]
            token[at] = merged
            alive[right] = False
            rank[right] = _NONE
            after[at] = beyond
            inner = beyond < n
            before[beyond[inner]] = at[inner]
            # A neighbour may itself have just been merged, so both sides are read anew.
            left = before[at]
            touched = np.concatenate([left[left < n], at])
            touched = np.unique(touched) if several else np.sort(touched)
            fresh = self._pair_ranks(token[touched], token[after[touched]])
            rank[touched] = fresh
            queue.push_all(fresh, touched)
        return token[:n][alive], np.bincount(piece[alive], minlength=len(pieces))

    def encode_set(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different pre-tokens: all ids, and for each one where its own begin and how
        many there are.  A pre-token that is a token itself keeps its id."""
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int64)
        rest = np.flatnonzero(whole < 0)
        merged, counts = self.merge([pieces[i] for i in rest]) if len(rest) else (np.zeros(0, np.int64), 0)
        begins, sizes = np.arange(len(pieces)), np.ones(len(pieces), np.int64)
        sizes[rest] = counts
        begins[rest] = len(pieces) + np.cumsum(counts) - counts
        return np.concatenate([whole, merged]), begins, sizes

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """For runs of texts: the ids of all of them, the bounds of each text's share, and
        whether they continue the text before (see `text_parts`)."""
        held, amount = [], 0
        for part in text_parts(texts):
            held.append(part)
            amount += len(part[0])
            if amount >= ENCODED_AT_ONCE:
                yield from self._encode_together(held)
                held, amount = [], 0
        if held:
            yield from self._encode_together(held)

    def _encode_together(self, parts: list[tuple[np.ndarray, np.ndarray, bool]]) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        runs, distinct, samples = [], [], []
        for data, offsets, _ in parts:
            starts, ends, _ = split_texts(data, offsets, self.classes) if len(data) else ([], [], [])
            starts, ends = np.asarray(starts, np.int64), np.asarray(ends, np.int64)
            seen, first, order = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            runs.append((order, np.searchsorted(starts, offsets)))
            distinct.append(seen)
            samples += [data[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        _, first, number = np.unique(np.concatenate(distinct), return_index=True, return_inverse=True)
        ids, begins, sizes = self.encode_set([samples[i] for i in first.tolist()])
        done = 0
        for (order, bounds), seen, (_, _, continued) in zip(runs, distinct, parts, strict=True):
            joined, ends = gather(ids, begins, sizes, number[done : done + len(seen)][order])
            done += len(seen)
            yield joined, np.append(0, ends)[bounds], continued

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return self.tokens.join(np.asarray(ids, np.int64))[0].tobytes()

    def digests(self, texts: pa.Array) -> Iterator[tuple[int, str, str]]:
        """For each text: token count, checksum of its ids, and checksum of the bytes decoded from them."""
        count, listed, original = 0, None, None
        for ids, bounds, continued in self.encode(texts):
            (named, name_ends), (decoded, byte_ends) = self.names.join(ids), self.tokens.join(ids)
            name_ends, byte_ends = np.append(0, name_ends)[bounds], np.append(0, byte_ends)[bounds]
            for i, n in enumerate(np.diff(bounds).tolist()):
                if i or not continued:
                    if listed is not None:
                        yield count, listed.hexdigest(), original.hexdigest()
                    count, listed, original = 0, hashlib.sha256(), hashlib.sha256()
                if n:
                    if count:
                        listed.update(b",")
                    listed.update(named[name_ends[i] : name_ends[i + 1] - 1])
                    original.update(decoded[byte_ends[i] : byte_ends[i + 1]])
                    count += n
        if listed is not None:
            yield count, listed.hexdigest(), original.hexdigest()


def read_ranks(path: str | None = None) -> bytes:
    """A rank file; without a path, the multilingual one in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def token_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text and decodes the ids again.

    Returns `doc_id`, `n_tokens`, `ids_sha256` (of the decimal ids joined by commas)
    and `decoded_sha256` (of the decoded bytes).  Null and empty texts have no tokens.
    Rows with a null or repeated id are encoded like others; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary file, under 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        for batch in batches:
            coder = coder or BytePairs(shared.value)
            rows = list(coder.digests(batch.column(1)))
            counts, ids, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, SCHEMA)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of all `documents`, by the ranks in $TOKENIZER_DIR."""
    return token_digests(read_table(spark, tables_dir, "documents"), read_ranks())
