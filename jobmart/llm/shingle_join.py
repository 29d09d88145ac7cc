"""Similar documents by an exact join of their shingle sets, small and large ones apart.

Small sets are joined by their subsets: two of them have k shingles in common exactly if
some subset of size k belongs to both.  Large sets are found through inverted lists of
their rarest shingles: two sets that are similar enough have one of those in common.  What a
list brings together is compared in full.  The boundary between small and large is where
listing subsets would begin to cost more than reading lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from jobmart.llm.byteruns import LOWER_CASE, WHITE_SPACE, mix, run_hashes, text_blocks, word_hashes, words
from jobmart.llm.components import connected_components
from jobmart.operators.membership import set_apart
from jobmart.sources.tables import read_table
from jobmart.storage import TableStore, released_shuffles

SHINGLE_WORDS = 4
#: Linked at 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 85
#: The boundary between small and large sets is sought up to this size.
LARGEST_SMALL = 20
#: At most this many shingles count as frequent, and each task gets a list of them.
MOST_FREQUENT = 1 << 20
#: Shingles counted in one group, and sets in one block of a comparison.
COUNTED_AT_ONCE, COMPARED_AT_ONCE = 1 << 22, 256
#: Bytes of sets that leave a task together.
SENT_AT_ONCE = 1 << 24

_SHINGLE_BITS = 48


def distinct_shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, each text's number of distinct shingles, and these
    shingles, sorted within each text, with the text that each belongs to."""
    for base in range(0, len(texts), 1 << 15):
        for first, stop, data, offsets in text_blocks(texts.slice(base, 1 << 15)):
            starts, ends, bounds = words(data, offsets, WHITE_SPACE)
            hashes = word_hashes(data, starts, ends, LOWER_CASE)
            n_words = np.diff(bounds)
            owner = np.repeat(np.arange(stop - first, dtype=np.uint64), n_words)
            runs = run_hashes(hashes, SHINGLE_WORDS)
            inside = owner[: len(runs)] == owner[SHINGLE_WORDS - 1 :] if len(runs) else np.zeros(0, bool)
            short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
            whole = [run_hashes(hashes[bounds[d] : bounds[d + 1]], int(n_words[d])) ^ np.uint64(n_words[d]) for d in short]
            shingles = mix(np.concatenate([runs[inside], *whole])) >> np.uint64(64 - _SHINGLE_BITS)
            owner = np.concatenate([owner[: len(runs)][inside], short.astype(np.uint64)])
            packed = np.unique(owner << np.uint64(_SHINGLE_BITS) | shingles)
            owner = (packed >> np.uint64(_SHINGLE_BITS)).astype(np.int64)
            size = np.bincount(owner, minlength=stop - first)
            yield base + first, size, packed & np.uint64((1 << _SHINGLE_BITS) - 1), owner


def _set_ids(size: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """A number for each set, the same for equal sets; 0 for empty ones."""
    ids = np.zeros(len(size), np.uint64)
    begins = np.cumsum(size) - size
    filled = size > 0
    if filled.any():
        ids[filled] = mix(np.add.reduceat(mix(shingles + np.uint64(1)), begins[filled]) + size[filled].astype(np.uint64))
    return ids.view(np.int64)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, ids = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for first, size, shingles, _ in distinct_shingles(batch.column(1)):
            n[first : first + len(size)] = size
            ids[first : first + len(size)] = _set_ids(size, shingles)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(ids)], ["doc_id", "n_shingles", "set_id"])


# --- frequent shingles -----------------------------------------------------------------------


def _short_names(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Shingles by their first 32 + `bits` bits; a rare mix-up only alters the order of shingles."""
    return shingles >> np.uint64(_SHINGLE_BITS - 32 - bits)


def _parts_to_count(bits: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, amount = [], 0
        for batch in batches:
            for _, _, shingles, _ in distinct_shingles(batch.column(0)):
                held.append(_short_names(shingles, bits))
                amount += len(shingles)
                if amount >= COUNTED_AT_ONCE:
                    yield _by_part(held)
                    held, amount = [], 0
        if amount:
            yield _by_part(held)

    return split


def _by_part(held: list[np.ndarray]) -> pa.RecordBatch:
    """Counted shingles by part; one that occurs once needs no count."""
    names, counts = np.unique(np.concatenate(held), return_counts=True)
    columns: dict[str, list] = {"part": [], "once": [], "often": [], "counts": []}
    part = (names >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        here, n = names[low:high].astype(np.uint32), counts[low:high]
        for name, values in (("once", here[n == 1]), ("often", here[n > 1]), ("counts", n[n > 1].astype(np.uint32))):
            columns[name].append(values.tobytes())
        columns["part"].append(int(part[low]))
    return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64() if k == "part" else pa.binary()) for k, v in columns.items()})


def _count_part(at_least: int):
    def count(t: pa.Table) -> pa.Table:
        once, often, counts = (np.frombuffer(b"".join(t.column(c).to_pylist()), np.uint32) for c in ("once", "often", "counts"))
        names = np.concatenate([once, often])
        n = np.concatenate([np.ones(len(once), np.int64), counts])
        order = np.argsort(names, kind="stable")
        names, n = names[order], n[order]
        begins = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        total = np.add.reduceat(n, begins)
        frequent = total >= at_least
        part = np.int64(t.column("part")[0].as_py()) << 32
        return pa.table({"shingle": names[begins][frequent].astype(np.int64) + part, "n": total[frequent]})

    return count


def frequent_shingles(texts: DataFrame, total: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The bits kept of a shingle's name, the names of frequent shingles, and their counts.

    Frequent are those in at least total / MOST_FREQUENT documents, so there are no more
    than MOST_FREQUENT of them in a corpus of any size.
    """
    bits = min(max(total // COUNTED_AT_ONCE, 15).bit_length(), _SHINGLE_BITS - 32)
    at_least = max(2, -(-total // MOST_FREQUENT))
    parts = texts.mapInArrow(_parts_to_count(bits), "part long, once binary, often binary, counts binary")
    with released_shuffles(texts.sparkSession):
        counted = parts.groupBy("part").applyInArrow(_count_part(at_least), "shingle long, n long").toArrow().sort_by("shingle")
    return bits, counted.column("shingle").to_numpy().astype(np.uint64), counted.column("n").to_numpy()


# --- inverted lists --------------------------------------------------------------------------


def _least_common(size: np.ndarray) -> np.ndarray:
    """What a set of this size has in common at least with any set that it is linked to."""
    return -(-MIN_PERCENT * size // 100)


def _postings(frequent):
    """Each set's rarest shingles, as many as it may lack in another one, and one more."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, names, counts = frequent.value
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for _, size, shingles, owner in distinct_shingles(batch.column(0)):
                ids = _set_ids(size, shingles)
                new = (size > 0) & ~np.isin(ids, seen)
                new[np.setdiff1d(np.arange(len(ids)), np.unique(ids, return_index=True)[1])] = False
                seen = np.concatenate([seen, ids[new]])[-(1 << 16) :]  # copies often stand close together
                mine = new[owner]
                shingles, owner = shingles[mine], owner[mine]
                if not len(owner):
                    continue
                short = _short_names(shingles, bits)
                n = np.zeros(len(short), np.int64)
                if len(names):
                    at = np.minimum(np.searchsorted(names, short), len(names) - 1)
                    n = np.where(names[at] == short, counts[at], 0)
                often = np.flatnonzero(n)
                order = np.arange(len(n))
                if len(often):  # rare shingles first, in the order of their hashes
                    order = np.lexsort((shingles, n, owner))
                owner = owner[order]
                place = np.arange(len(owner)) - np.searchsorted(owner, owner)
                kept = place <= (size - _least_common(size))[owner]
                yield pa.RecordBatch.from_pydict({
                    "shingle": shingles[order][kept].view(np.int64), "set_id": ids[owner[kept]], "size": size[owner[kept]],
                })

    return write


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles, once for every tile that needs them."""
    sent = set()
    for batch in batches:
        tiles = batch.column(1).to_pylist()
        for first, size, shingles, _ in distinct_shingles(batch.column(0)):
            rows, held = [], 0
            for i, (set_id, values) in enumerate(zip(_set_ids(size, shingles).tolist(), np.split(shingles, np.cumsum(size)[:-1]), strict=True)):
                for tile in tiles[first + i]:
                    if (tile, set_id) not in sent:
                        sent.add((tile, set_id))
                        rows.append((tile, set_id, values.tobytes()))
                        held += values.nbytes
                        if held >= SENT_AT_ONCE:
                            yield _set_rows(rows)
                            rows, held = [], 0
            yield _set_rows(rows)


def _set_rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    tiles, ids, sets = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(tiles, pa.int64()), pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["tile", "set_id", "shingles"])


def _sets_of(needed: DataFrame, texts: DataFrame, sketches: DataFrame, store: TableStore, name: str) -> DataFrame:
    """The shingles of the sets that each tile needs (`tile`, `set_id`), read from one document each.

    There may be more sets than asked for, and repeated ones, where rows repeat an id."""
    tiles = needed.groupBy("set_id").agg(F.collect_set("tile").alias("tiles"))
    docs = sketches.join(tiles.select("set_id"), "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    placed = docs.join(tiles, "set_id").groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("tiles"))).alias("tiles"))
    placed = store.write(placed, f"{name}_documents")
    maybe, _ = set_apart(texts, placed, ["doc_id"], store, f"{name}_filter")
    return maybe.join(placed, "doc_id").select("text", "tiles").mapInArrow(_full_sets, "tile long, set_id long, shingles binary")


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the pairs of each tile, whose sets stand before them."""
    tile, sets = None, {}
    for batch in batches:
        pairs, common, sizes = [], [], []
        for key, a, b, shingles in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3), strict=True):
            if key != tile:
                tile, sets = key, {}
            if b is None:
                sets[a] = np.frombuffer(shingles.as_buffer(), np.uint64).copy()
                continue
            small, large = sorted((sets[a], sets[b]), key=len)
            at = np.searchsorted(large, small)
            at[at == len(large)] = 0
            pairs.append((a, b))
            common.append(int(np.count_nonzero(large[at] == small)))
            sizes.append(len(small) + len(large))
        a, b = zip(*pairs, strict=True) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, common, sizes)], ["a", "b", "common", "sizes"])


def _blocks(live: DataFrame) -> DataFrame:
    """Blocks of sets that meet in the same lists, each of about COMPARED_AT_ONCE sets at most."""
    homes = live.groupBy("set_id").agg(F.min("leader").alias("home"))
    parts = homes.groupBy("home").agg(F.ceil(F.count("*") / COMPARED_AT_ONCE).alias("parts"))
    return homes.join(parts, "home").select("set_id", F.xxhash64("home", F.pmod(F.xxhash64("set_id"), "parts")).alias("block"))


def compare(pairs: DataFrame, blocks: DataFrame, texts: DataFrame, sketches: DataFrame, store: TableStore, name: str) -> DataFrame:
    """The distance, 1 - intersection / union, of pairs (`a`, `b`) of different sets.

    The pairs of two blocks make a tile, and each set is sent once for each of its tiles.
    """
    side = [blocks.select(F.col("set_id").alias(c), F.col("block").alias(f"{c}_block")) for c in "ab"]
    tiled = pairs.join(side[0], "a").join(side[1], "b").select(F.xxhash64("a_block", "b_block").alias("tile"), "a", "b")
    tiled = store.write(tiled, f"{name}_pairs")
    needed = tiled.select("tile", F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = _sets_of(needed, texts, sketches, store, name).select("tile", F.col("set_id").alias("a"), F.lit(None).cast("long").alias("b"), "shingles")
    dealt = sets.unionByName(tiled.withColumn("shingles", F.lit(None).cast("binary")))
    dealt = dealt.repartition("tile").sortWithinPartitions("tile", F.col("b").asc_nulls_first())
    found = dealt.mapInArrow(_common, "a long, b long, common long, sizes long")
    return found.select("a", "b", (1 - F.col("common") / (F.col("sizes") - F.col("common"))).alias("distance"),
                        (100 * F.col("common") >= MIN_PERCENT * (F.col("sizes") - F.col("common"))).alias("linked"))


def _similar_size(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= MIN_PERCENT * F.greatest(a, b)


def _pairs_in_lists(members: DataFrame) -> DataFrame:
    """Pairs of a list's members that may be linked although its first set does not link both.

    Pairs grow with the square of a list's length.  So the sets of a long list are dealt out
    in `parts`, each of which meets all others in a task of its own.
    """
    limit = 1 - MIN_PERCENT / 100
    near = F.col("distance") <= 2 * limit + 1e-9
    apart = members.filter(~F.col("linked")).select(
        "shingle", F.col("set_id").alias("a"), F.col("size").alias("a_size"), F.pmod(F.xxhash64("set_id"), "parts").alias("part"),
        F.explode(F.when(near, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("linked"),
    )
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    others = members.select("shingle", F.col("set_id").alias("b"), F.col("size").alias("b_size"), "linked", every_part)
    return apart.join(others, ["shingle", "linked", "part"]).filter(
        (F.col("linked") & (F.col("a") != F.col("b"))) | (F.col("a") < F.col("b")))


def _list_links(live: DataFrame, texts: DataFrame, sketches: DataFrame, store: TableStore, boundary: int) -> DataFrame:
    """Links with at least one large set, or others that connect the same sets.

    Every member of a list is compared with the list's first set.  Members linked to it
    need no comparison with each other.  By the triangle inequality, those at more than
    twice the distance of a link can't be linked to them either.
    """
    large = F.greatest("size", "leader_size") > boundary
    first = live.filter(F.col("set_id") != F.col("leader")).filter(large & _similar_size("size", "leader_size"))
    blocks = store.write(_blocks(live), "blocks")
    pairs = first.select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct()
    first = store.write(compare(pairs, blocks, texts, sketches, store, "first"), "first_compared")
    known = first.select(F.col("a").alias("leader"), F.col("b").alias("set_id"), "distance", "linked")
    at_least = 1 - F.least("size", "leader_size") / F.greatest("size", "leader_size")
    members = live.filter(F.col("set_id") != F.col("leader")).join(known, ["leader", "set_id"], "left").select(
        "shingle", "set_id", "size", F.coalesce("linked", F.lit(False)).alias("linked"), F.coalesce("distance", at_least).alias("distance"),
        F.ceil(F.col("length") / COMPARED_AT_ONCE).alias("parts"),
    )
    rest = _pairs_in_lists(members).filter((F.greatest("a_size", "b_size") > boundary) & _similar_size("a_size", "b_size"))
    # Pairs that are left meet in a list for each rare shingle that they have in common, and
    # linked ones have many: all that they must share but what can lie beyond the rare ones.
    largest = F.greatest("a_size", "b_size")
    must_share = F.ceil(MIN_PERCENT * (F.col("a_size") + F.col("b_size")) / (100 + MIN_PERCENT))
    enough = must_share - F.ceil(MIN_PERCENT * largest / 100) + 1
    rest = rest.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.count("*").alias("n"), F.first(enough).alias("enough")).filter("n >= enough").select("a", "b")
    second = compare(rest, blocks, texts, sketches, store, "second")
    return first.filter("linked").select("a", "b").unionByName(store.write(second.filter("linked").select("a", "b"), "second_links"))


# --- subsets of small sets -------------------------------------------------------------------


def n_subsets(size: int) -> int:
    """How many subsets of a set can be what it has in common with a linked one."""
    return sum(comb(size, k) for k in range(size - int(_least_common(np.int64(size))) + 1))


def _subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, sizes, kept, subsets = [], [], [], []
        for set_id, shingles in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            values = [int(v) for v in mix(np.frombuffer(shingles.as_buffer(), np.uint64) + np.uint64(1))]
            total = sum(values)
            for lacking in range(len(values) - int(_least_common(np.int64(len(values)))) + 1):
                for left_out in combinations(values, lacking):
                    sets.append(set_id)
                    sizes.append(len(values))
                    kept.append(len(values) - lacking)
                    subsets.append((total - sum(left_out)) % (1 << 64) - (1 << 63))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (sets, sizes, kept, subsets)], ["set_id", "size", "kept", "subset"])


def _subset_links(texts: DataFrame, sketches: DataFrame, store: TableStore, boundary: int) -> DataFrame:
    """Links between small sets: of those with a subset in common, each with the smallest."""
    small = sketches.filter(F.col("n_shingles") <= boundary).select(F.lit(0).cast("long").alias("tile"), "set_id").distinct()
    # A text that only shares its id with a small one may be long.
    sets = _sets_of(small, texts, sketches, store, "small").filter(F.length("shingles") <= 8 * boundary)
    listed = sets.select("set_id", "shingles").mapInArrow(_subsets, "set_id long, size long, kept long, subset long")
    smallest = listed.groupBy("subset", "kept").agg(F.min(F.struct("size", "set_id")).alias("first"), F.count("*").alias("n"))
    pairs = listed.join(smallest.filter("n > 1"), ["subset", "kept"]).filter(F.col("set_id") != F.col("first.set_id"))
    return pairs.filter(100 * F.col("kept") >= MIN_PERCENT * (F.col("size") + F.col("first.size") - F.col("kept"))).select(
        F.col("first.set_id").alias("a"), F.col("set_id").alias("b")).distinct()


def cheapest_boundary(sets: dict[int, int], read: dict[int, int]) -> int:
    """Up to which size subsets are listed: as long as that takes fewer rows than reading lists.

    `sets` counts the sets of each size, `read` the members of the lists that they are in.
    """
    saved, best, boundary = 0, 0, 0
    for size in range(1, LARGEST_SMALL + 1):
        saved += read.get(size, 0) - sets.get(size, 0) * n_subsets(size)
        if saved > best:
            best, boundary = saved, size
    return boundary


# --- the join --------------------------------------------------------------------------------


def similar_document_groups(docs: DataFrame, store: TableStore, id_col: str = "doc_id", text_col: str = "text",
                            boundary: int | None = None) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles` and `component_id`.

    Documents are linked when their sets of four-word shingles have a Jaccard similarity of
    at least 0.85, without exception.  `component_id` is the smallest id reachable over links.
    Letters A-Z count as lower case, words end at white space, and a text of fewer than four
    words is one shingle.  A null or empty text has no shingles and is linked with nothing.
    A row without an id has no component; rows that repeat an id get one component each, by
    their own texts.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = store.write(rows.mapInArrow(_sizes, "doc_id long, n_shingles long, set_id long"), "sketches")
    named = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    texts = rows.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    total = named.agg(F.sum("n_shingles")).first()[0] or 0
    frequent = rows.sparkSession.sparkContext.broadcast(frequent_shingles(texts.select("text"), total))
    postings = store.write(texts.select("text").mapInArrow(_postings(frequent), "shingle long, set_id long, size long"), "postings")
    lists = postings.groupBy("shingle").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"))
    shared = postings.join(lists.filter("leader != last").drop("last"), "shingle")
    shared = store.write(shared.groupBy("shingle", "set_id").agg(F.first("size").alias("size"), F.first("leader").alias("leader")), "shared")
    store.drop("postings")  # by far the largest table here
    # A list holds its first set's size itself; to look it up by set would gather all lists that begin with that set.
    whole = Window.partitionBy("shingle")
    leader_size = F.max(F.when(F.col("set_id") == F.col("leader"), F.col("size"))).over(whole)
    live = store.write(shared.withColumns({"leader_size": leader_size, "length": F.count("*").over(whole)}), "lists")
    if boundary is None:
        sizes = named.filter(F.col("n_shingles") <= LARGEST_SMALL).groupBy("n_shingles").agg(F.count_distinct("set_id"))
        read = live.filter(F.col("size") <= LARGEST_SMALL).groupBy("size").agg(F.sum("length"))
        boundary = cheapest_boundary(dict(map(tuple, sizes.collect())), dict(map(tuple, read.collect())))
    links = _list_links(live, texts, named, store, boundary)
    if boundary:
        links = links.unionByName(_subset_links(texts, named, store, boundary))
    parents = connected_components(links, store)
    sets = named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(parents, F.col("set_id") == F.col("node"), "left")
    sets = store.write(sets.select("set_id", "doc_id", F.coalesce("parent", "set_id").alias("root")), "sets")
    least = sets.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = sets.select("set_id", "root").join(least, "root").drop("root")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketches.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents in the `documents` table, one row per document."""
    return similar_document_groups(read_table(spark, tables_dir, "documents"), TableStore.for_job(spark, "similar_documents"))
