"""Dropping and changing a few documents moves only those few."""

from pyspark.sql import functions as F

import corpus_pipeline
from jobmart.llm.secret_findings import without_secrets
from jobmart.storage import TableStore


def shuffled_bytes(df):
    """Runs a query and adds up what its exchanges held."""
    run = df._jdf.queryExecution().executedPlan()
    df.collect()
    todo, total = [run], 0
    while todo:
        node = todo.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            todo.append(node.plan())
        elif name == "ShuffleExchangeExec":
            total += node.metrics().apply("dataSize").value()
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return total


def test_texts_that_stay_unchanged_are_not_shuffled(spark):
    """A twentieth of 400 made-up documents is dropped, or holds a made-up secret."""
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(
        F.repeat(F.lit("plain words "), 500), "id", F.lit(" Ab3dEf6hIj9kLm2n")).alias("text"))
    store = TableStore.for_job(spark, "test_without")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = corpus_pipeline.numbered(docs, store)
        left = corpus_pipeline.without(rows, rows.where("row.doc_id % 20 = 0"), store)
        found = docs.where("doc_id % 20 = 0").select("doc_id", F.lit("Ab3dEf6hIj9kLm2n").alias("value"), F.lit(True).alias("secret"))
        clean = without_secrets(docs, found)
        assert left.count() == 380 and clean.where("text LIKE '%[secret]'").count() == 20 and clean.count() == 400
        assert shuffled_bytes(rows.join(rows.where("row.doc_id % 20 = 0"), "number", "left_anti")) > 400 * 6000
        assert shuffled_bytes(left) < 400 * 6000 / 4 and shuffled_bytes(clean) < 400 * 6000 / 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
