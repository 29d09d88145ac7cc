"""Finding secrets in texts, with a random forest that removes false positives.

Findings are long values with digits, and values of any look that are given to a
credential, such as a password.  A forest judges all of them by length, character
transitions, dictionary coverage and what stands around them.  It learns from findings
whose form leaves no doubt and from generated examples of keys, passwords and ordinary values.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from jobmart.operators.membership import set_apart
from jobmart.sources.tables import read_table
from jobmart.storage import TableStore

#: Characters of a value by itself, and of one that is given to a credential.
MIN_LENGTH, MIN_GIVEN = 16, 4
#: At most so many labelled findings of each kind train the forest, picked by a hash.
TRAINING_FINDINGS = 10_000
#: Generated texts of each kind, and the ordinary words that they are made of.
EXAMPLES, EXAMPLE_WORDS = 3000, 1000
TREES, DEPTH, SEED = 20, 8, 17

CREDENTIAL_WORD = r"(?i)(token|secret|passw|pwd|credential|api_?-?key|access_?-?key|private_?-?key|auth(?!or(?!i[sz]))|bearer)"
#: What stands before a value given to a credential, before a quoted one, and before a password in an address.
GIVEN = CREDENTIAL_WORD + r"[\w-]*[\\\"'\])]*\s*[=:]+>?\s*[\\\"'(]*((bearer|basic|token)\s+)?$"
QUOTED = CREDENTIAL_WORD + r"[\w-]*[\\\"'\])]*\s*[=:]+>?\s*[\\(]*[\"']$"
LOGIN = r"://[^/@:\s]*:$"
#: The bounds between values and the signs that part them.
PARTS = r"(?<=[^A-Za-z0-9_+/.~@!#$%^*-])|(?=[^A-Za-z0-9_+/.~@!#$%^*-])"
#: Parts and characters before a value that are looked at.
LEAD_PARTS, LEAD_CHARS = 8, 100
ADDRESS = r"(?i)(^//|@[a-z0-9-]+\.|^www\.|\.(com|org|net|html?|php|png|jpe?g|js|css)\b)"
#: Numbers and dates, mail addresses, hosts with short paths, and words with a digit or two at the end.
HARMLESS = r"^([0-9.,/+-]+|[\w.+-]+@[A-Za-z0-9-]+(\.[A-Za-z]+)+|(//|www\.)[A-Za-z0-9.-]+(/[^/@]{0,15})*)$"
#: Checksums and ids have the form of a key, but are public: 32, 40 or 64 hexadecimal digits, and UUIDs.
PUBLIC_FORM = r"(?i)^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
#: Words that stand beside them.
PUBLIC_WORD = r"(?i)\b(commit|revision|merge|sha-?\d+|md5|checksum|digest|hash|uuid|guid|[a-z-]*id|etag)\b"
PLAIN = r"^[A-Za-z]?[a-z]+([_-][a-z]+)*[_-]?[0-9]{1,2}$"
REPLACEMENT = "[secret]"


def findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every value that may be a secret: `doc_id`, `position` (number of its word, from 0),
    `value`, the text `lead` before and `follow` after it, and whether it is `given` to a
    credential.  A word such as a line of JSON or an address can hold several."""
    words = docs.select(F.col(id_col).alias("doc_id"), F.split(F.col(text_col).cast("string"), r"[\x09-\x0D\x20]+").alias("words"))
    words = words.withColumn("named", F.transform("words", lambda w: w.rlike(CREDENTIAL_WORD)))

    def near(i: Column, *steps: int) -> Column:
        return F.concat_ws(" ", *(F.get("words", i + s) for s in steps))

    placed = F.transform("words", lambda w, i: F.when(
        ((F.length(w) >= MIN_LENGTH) & w.rlike("[0-9]")) | (F.contains(w, F.lit("://")) & F.contains(w, F.lit("@")))
        | F.get("named", i) | F.get("named", i - 1) | F.get("named", i - 2) | F.get("named", i - 3),
        F.struct(i.alias("position"), F.split(w, PARTS).alias("parts"), F.right(near(i, -3, -2, -1), F.lit(LEAD_CHARS)).alias("before"),
                 F.left(near(i, 1, 2), F.lit(LEAD_CHARS)).alias("after")),
    ))
    found = words.select("doc_id", F.inline(F.array_compact(placed)))
    pieces = F.transform("parts", lambda p, k: F.when(F.length(p) >= MIN_GIVEN, F.struct(
        p.alias("part"),
        F.concat("before", F.lit(" "), F.array_join(F.slice("parts", F.greatest(F.lit(1), k - LEAD_PARTS + 1), F.least(k, F.lit(LEAD_PARTS))), "")).alias("lead"),
        F.concat(F.array_join(F.slice("parts", k + 2, F.lit(3)), ""), F.lit(" "), "after").alias("follow"),
    )))
    found = found.select("doc_id", "position", F.inline(F.array_compact(pieces)))
    part, lead = F.col("part"), F.col("lead")
    login = lead.rlike(LOGIN) & F.contains(part, F.lit("@"))
    value = (
        F.when(login, F.regexp_extract(part, "^(.*)@", 1))
        .when(part.rlike("^//[^/@]+@"), F.regexp_extract(part, "^//([^/@]+)@", 1))
        .otherwise(F.regexp_replace(part, r"^[.*]+|[.*]+$", ""))
    )
    found = found.select("doc_id", "position", value.alias("value"), "lead", "follow", (login | lead.rlike(GIVEN)).alias("given"))
    long = (F.length("value") >= MIN_LENGTH) & F.col("value").rlike("[0-9]")
    return found.filter(long | (F.col("given") & (F.length("value") >= MIN_GIVEN)))


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.length(text)


def with_features(found: DataFrame, known: list[int]) -> DataFrame:
    """Adds `features`; `known` is the dictionary that `known_triplets` makes."""
    value, lead = F.col("value"), F.col("lead")
    letters = F.split(F.lower(F.regexp_replace("value", "[^A-Za-z]", "")), "")
    found = found.withColumn("_codes", F.transform(letters, lambda c: F.ascii(c) - 97))
    code = lambda i: F.get("_codes", i) * 676 + F.get("_codes", i + 1) * 26 + F.get("_codes", i + 2)
    table = F.lit(known).cast("array<bigint>")
    hits = F.aggregate(
        F.sequence(F.lit(0), F.size("_codes") - 3), F.lit(0).cast("long"),
        lambda n, i: n + F.call_function("getbit", F.get(table, F.floor(code(i) / 64).cast("int")), code(i) % 64),
    )
    covered = F.when(F.size("_codes") >= 3, hits / (F.size("_codes") - 2)).otherwise(0.0)
    measures = [
        F.length(value), _share(value, "[0-9]"), _share(value, "[A-Z]"), _share(value, "[^A-Za-z0-9]"),
        _share(value, r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"), _share(value, "(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        F.size(F.array_distinct(F.split(value, ""))) / F.length(value), covered,
        value.rlike("^[0-9a-fA-F]+$"), value.rlike("^[0-9]+$"), _share(value, "[/.]"), value.rlike(ADDRESS),
        lead.rlike(CREDENTIAL_WORD), F.col("given"), lead.rlike("[\"']$"), F.col("follow").rlike(CREDENTIAL_WORD),
        F.col("follow").rlike("^[\"']?[=:]"),
        value.rlike(PUBLIC_FORM), lead.rlike(PUBLIC_WORD) | F.col("follow").rlike(PUBLIC_WORD),
    ]
    vector = array_to_vector(F.array(*(m.cast("double") for m in measures)))
    return found.withColumn("features", vector).drop("_codes")


def certain_label(found: DataFrame) -> Column:
    """What the forest learns: 1 for quoted values given to a credential and passwords in
    addresses, 0 for forms that hold no credential, null where the form leaves doubt."""
    value, lead = F.col("value"), F.col("lead")
    harmless = (value.rlike(HARMLESS) | value.rlike(PLAIN)) & ~lead.rlike(CREDENTIAL_WORD)
    return F.when(F.col("given") & (lead.rlike(QUOTED) | lead.rlike(LOGIN)), 1.0).when(harmless & ~F.col("given"), 0.0)


def known_triplets(texts: DataFrame, text_col: str = "text") -> list[int]:
    """The letter triplets within the words of ordinary texts: 26**3 bits in 275 numbers."""
    words = F.split(F.lower(F.col(text_col).cast("string")), "[^a-z]+")
    each = texts.select(F.explode(words).alias("w")).filter("length(w) between 3 and 60").distinct().select(
        F.explode(F.transform(F.sequence(F.lit(1), F.length("w") - 2), lambda i: F.substring("w", i, 3))).alias("t")
    ).distinct()
    letter = lambda i: F.ascii(F.substring("t", i, 1)) - 97
    coded = each.select((letter(1) * 676 + letter(2) * 26 + letter(3)).alias("code"))
    bits = coded.groupBy(F.floor(F.col("code") / 64).cast("int").alias("n")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("code") % 64)).alias("bits")
    )
    table = dict(map(tuple, bits.collect()))
    return [table.get(i, 0) for i in range(26**3 // 64 + 1)]


def example_findings(ordinary: DataFrame) -> DataFrame:
    """Findings in generated texts, with their `label`: random keys and passwords in the
    places where they are usually written, and ordinary values in the same places."""
    words = ordinary.select(F.explode(F.split(F.lower(F.col("text").cast("string")), "[^a-z]+")).alias("w"))
    words = words.filter("length(w) between 4 and 12").distinct().orderBy(F.xxhash64("w"), "w").limit(EXAMPLE_WORDS)
    known = [r["w"] for r in words.collect()] or ["example", "page", "index"]

    def number(n: int, most: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(n)), F.lit(most)).cast("int")

    def pick(options: Column, n: int) -> Column:
        return F.get(options, F.pmod(F.xxhash64("id", F.lit(n)), F.size(options)).cast("int"))

    def filled(templates: list[str]) -> Column:
        """One of the templates, with the columns named in <> put in."""
        pieces = [t.replace(">", "<").split("<") for t in templates]
        return pick(F.array(*(F.concat(*(F.col(x) if i % 2 else F.lit(x) for i, x in enumerate(p))) for p in pieces)), 9)

    names = ["token", "secret", "password", "api_key", "secret_key", "access_token", "aws_secret_access_key", "DB_PASSWORD", "client-secret"]
    given = ['<N> = "<K>"', "<N>: <K>", "<N>=<K> <W1>", "<N> = <K>", "export <N>='<K>'", '{"id":<D1>,"<N>":"<K>","kind":"<W1>"}',
             "https://<W1>.example.com/v1?page=<D0>&<N>=<K>", "postgres://<W1>:<K>@db.example.com/<W2>", "<W1> Authorization: Bearer <K>"]
    alone = ["<W1> the <N> is <K> <W2>", "<W1> <M> <W2>"]
    harmless = ["<N>: <W1> <W2>", "<N> = <W1>", "the <N>: <W1>", "<W1> <W2>-<W3>-<W0>-<D1>", "<W1>_<W2>_<W3><D1>", "https://www.<W1>.com/<W2>/<W3><D1>.html",
                "http://<W1><D0>.example.com/page/<D1>", "http://<W1>.org/<W2>?id=<D2>&title=<W1>-<W2>-<W3>-<D0>", "<D2><D3><D3>", "49<D3><D3>",
                "2024-05-1<D0>T12:30:45.<D1>", "<W1><W2><D1><W3><D1><W0>", "<W1>and<W2><D0>and<D1>and<D1>", "<W1>.<W2><D1>@<W3>.com", "<N>_for_<W1>_<W2>_<D1>",
                "<W1> <H> <W2>", "<W1> <U> <W2>", "<W1> commit <H>", "<W1> checksum: <H>", "<W1>_id=<U> <W2>", '{"<W1>":"<H>","id":"<U>"}', "<H> <W1>.<W2>",
                "https://<W1>.example.com/<W2>/<U>"]
    rows = ordinary.sparkSession.range(2 * EXAMPLES).withColumns({"known": F.lit(known), "digest": F.sha2(F.col("id").cast("string"), 256)})
    rows = rows.withColumns(
        {f"W{n}": pick(F.col("known"), n) for n in range(4)}
        | {f"D{n}": number(10 + n, most).cast("string") for n, most in enumerate((10, 1000, 100_000, 1_000_000_000))}
        | {"N": pick(F.lit(names), 4), "base64": F.regexp_replace(F.base64(F.unhex("digest")), "=", ""), "short": number(5, 3) == 0}
    ).withColumn("mixed", F.regexp_replace("base64", "[+/]", ""))
    start = lambda text, length: F.substring(F.col(text), F.lit(1), length)
    rows = rows.withColumns({
        "H": start("digest", F.get(F.lit([32, 40, 64]), number(14, 3))), "M": start("mixed", number(15, 21) + 20),
        "U": F.regexp_replace(start("digest", F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
    })
    rows = rows.withColumn("K", F.when(
        F.col("short"), pick(F.array(start("mixed", number(6, 8) + 8), F.concat(F.initcap("W0"), "D1")), 7)
    ).otherwise(pick(F.array(start("digest", F.get(F.lit([32, 40, 64]), number(6, 3))), start("mixed", number(6, 21) + 16), F.col("base64")), 7)))
    secret = F.col("id") < EXAMPLES
    text = F.when(~secret, filled(harmless)).when(F.col("short"), filled(given)).otherwise(filled(given + alone))
    rows = rows.select(F.struct("id", F.when(secret, F.array("K", "M")).alias("keys")).alias("doc_id"), text.alias("text"))
    is_key = F.coalesce(F.array_contains("doc_id.keys", F.col("value")), F.lit(False))
    return findings(rows).withColumn("label", is_key.cast("double"))


def judge_findings(docs: DataFrame, ordinary: DataFrame, store: TableStore) -> DataFrame:
    """One row per finding: `doc_id`, `position`, `value`, `label`, `score` and `secret`.

    `score` is the share of the forest's votes for a secret and alone decides `secret`;
    `label` is what the form tells, for training only.  `ordinary` has texts (`text`) whose
    words make up the dictionary.  Null and empty texts have no findings.  A word with
    several findings has as many rows.  Findings carry their row's id, null or repeated as
    it may be; other columns are not read.
    """
    known = known_triplets(ordinary)
    found = with_features(findings(docs), known)
    found = store.write(found.withColumn("label", certain_label(found)).drop("lead", "follow", "given"), "findings")
    order = F.xxhash64("value", "position")
    kinds = [found.filter(F.col("label") == k).select("features", "label").orderBy(order).limit(TRAINING_FINDINGS) for k in (0.0, 1.0)]
    examples = with_features(example_findings(ordinary), known).select("features", "label")
    training = store.write(kinds[0].unionByName(kinds[1]).unionByName(examples), "training")
    sizes = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    weighed = training.withColumn("weight", F.when(F.col("label") == 1, sizes[0.0] / sizes[1.0]).otherwise(1.0))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, weightCol="weight").fit(weighed)
    found = forest.transform(found).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return found.select("doc_id", "position", "value", F.col("label").cast("int").alias("label"), "score", (F.col("score") >= 0.5).alias("secret"))


def without_secrets(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The same rows with each secret's text replaced, short ones only where they stand as
    words of their own; all other columns are unchanged."""
    listed = judged.filter("secret").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct((-F.length("value")).alias("order"), "value"))).alias("secrets")
    )
    store = TableStore.for_job(docs.sparkSession, "without_secrets")
    listed = store.write(listed, "listed")
    maybe, others = set_apart(docs, listed, ["doc_id"], store, "filter")
    clean = F.aggregate("found.secrets", F.col("docs.text"), lambda t, s: F.when(
        F.length(s["value"]) >= MIN_LENGTH, F.replace(t, s["value"], F.lit(REPLACEMENT))
    ).otherwise(F.regexp_replace(t, F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), s["value"], F.lit(r"\E(?![A-Za-z0-9])")), F.lit(REPLACEMENT))))
    joined = maybe.alias("docs").join(listed.alias("found"), F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")), "left")
    text = F.when(F.col("found.secrets").isNull(), F.col("docs.text")).otherwise(clean).alias("text")
    return others.unionByName(joined.select(*[text if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns]))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judged findings in all `documents`, with the words of `benchmark` as dictionary."""
    return judge_findings(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                          TableStore.for_job(spark, "document_secrets"))
