"""Stages of the corpus pipeline on small made-up tables."""

import random

import corpus_pipeline


def test_documents_at_four_fifths_similarity_are_near_duplicates(spark):
    random.seed(5)
    rows = []
    for i in range(20):
        words = [f"w{random.random()}" for _ in range(104)]
        # 100 shingles each, of which 90 are common: similarity 90 / 110, or 0.818.
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:94] + [f"n{random.random()}" for _ in range(10)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [2 * i for i in range(20)]


def test_one_of_the_copies_that_share_an_id_or_have_none_stays(spark):
    text = lambda k: " ".join(f"{k}w{i}" for i in range(20))
    rows = [(7, text("a")), (7, text("a")), (None, text("a")), (None, text("b")), (None, text("b")), (9, text("c")), (3, text("c")),
            (5, text("d")), (5, text("e")), (8, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    want = [(7, text("a")), (None, text("b")), (3, text("c")), (5, text("d")), (5, text("e")), (8, ""), (None, None)]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, want))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _row long, number long, row string, score int"
PLAIN = "A quiet walk along the river took us past the old mill and back home before dusk, {}."
# A made-up benchmark passage and a made-up key.
PASSAGE = "which of these seven planets has rings that a small telescope can show on any clear winter night"
KEY = "api_key = \"9f8A7c6B5d4E3f2A1b0C9d8E7f6A5b4C\""


def tables_of(spark, tmp_path, rows, labels, benchmark):
    """Documents whose other columns have names that stages could use themselves."""
    docs = [(i, t, "en", "web", len(t or ""), f"x{k}", k, -k, "r", 7) for k, (i, t) in enumerate(rows)]
    for name, data, schema in (("documents", docs, SCHEMA), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def run_stages(spark, folder):
    """What each stage returns, all applied one after the other."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = out[name] = spark.read.parquet(f"{folder}/{name}")
    return out


def test_every_stage_on_null_and_repeated_ids_and_clashing_names(spark, tmp_path):
    clean = [PLAIN.format(w) for w in ("said Ann", "wrote Ben", "as planned")]
    rows = [(None, PASSAGE), (None, clean[0]), (4, PASSAGE), (4, clean[1]), (5, f"{clean[2]} {KEY}"), (None, None), (6, ""), (6, None),
            (8, clean[1])]
    # Labels of one kind only teach nothing, so the first stage keeps everything.
    folder = tables_of(spark, tmp_path, rows, [(4, 1, 1), (5, 1, 1), (8, 1, 1), (6, 0, 1)], [(1, PASSAGE), (None, None), (2, "")])
    out = run_stages(spark, folder)
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    assert all(df.columns == columns for name, df in out.items() if name != "byte_level_bpe")
    texts = {name: sorted(((r.doc_id, r.text) for r in df.collect()), key=repr) for name, df in out.items() if "text" in df.columns}
    assert texts["toxicity"] == sorted(rows, key=repr)
    once = [r for r in rows if r not in ((None, PASSAGE), (8, clean[1]))]
    assert texts["near_duplicates"] == sorted(once, key=repr)
    left = [r for r in once if r[1] != PASSAGE]
    assert texts["benchmark_decontamination"] == sorted(left, key=repr)
    assert [i for i, _ in texts["secrets"]] == [i for i, _ in texts["benchmark_decontamination"]]
    by_row = {r._row: r for r in out["secrets"].collect()}
    assert KEY[11:-1] not in by_row[4].text and by_row[4].text.startswith(clean[2]) and by_row[4].n_chars == len(by_row[4].text)
    assert by_row[1].text == clean[0] and by_row[5].text is None and by_row[4]._id == "x4" and by_row[4].number == -4
    assert out["byte_level_bpe"].count() == len(left)


def test_the_whole_run_on_empty_tables(spark, tmp_path):
    folder = tables_of(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, folder).isEmpty()
