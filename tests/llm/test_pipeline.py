"""The stages of the corpus pipeline on small tables."""

import corpus_pipeline
from pyspark.sql import functions as F

from fleetshift.llm import mixing


def test_stages_keep_columns_and_take_effect(spark, docs):
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, "").checkpoint()
        found[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "tokens" or docs.columns == columns
    assert not found["language"] & {62, 63, 64, 65} and set(range(62)) <= found["language"]
    assert not found["quality"] & {61, 66} and set(range(61)) <= found["quality"]  # 61 is in capitals
    assert found["near duplicates"] == found["quality"] - {60}
    assert docs.where("decodes").count() == docs.count() > 0


def test_empty_table(spark, empty):
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, "")
    assert empty.where(F.col("doc_id").isNotNull()).count() == 0


def test_rows_with_repeated_and_missing_ids(spark, docs):
    some = docs.where("doc_id < 20")
    nameless = some.where("doc_id < 4").withColumn("doc_id", F.lit(None).cast("long"))
    apart = docs.where("doc_id = 30").withColumn("doc_id", F.lit(None).cast("long"))
    table = some.union(some).union(nameless).union(apart).checkpoint()
    stages = dict(corpus_pipeline.STAGES)
    assert stages["quality"](spark, table, "").count() == table.count()
    once = stages["near duplicates"](spark, table, "").checkpoint()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in once.collect()) == [(False, i) for i in range(20)] + [(True, 0)]
    mixed = stages["mix"](spark, table, "")
    assert mixed.where("doc_id is null").count() > 0
    words = sum(len(r.text.split()) for r in table.collect())
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - 1.5 * words) <= 100
    sized = mixing.measure(table)
    taken = mixing.mix_sources(sized, mixing.plan_sources(sized)).groupBy("row").agg(F.sum("words").alias("taken"))
    assert sized.join(taken, "row").where("taken > 2 * size").count() == 0


def test_mix_takes_whole_documents(spark, docs):
    table = docs.where("doc_id < 60").withColumn("text", F.replace("text", F.lit(" "), F.lit("\n"))).checkpoint()
    mixed = dict(corpus_pipeline.STAGES)["mix"](spark, table, "")
    assert {r.text for r in mixed.select("text").collect()} <= {r.text for r in table.select("text").collect()}


def test_mix_stores_no_texts(spark, docs, monkeypatch):
    stored = []
    own = type(docs).checkpoint
    monkeypatch.setattr(type(docs), "checkpoint", lambda self, *args: stored.append(self.columns) or own(self, *args))
    assert dict(corpus_pipeline.STAGES)["mix"](spark, docs, "").count() > 0
    assert stored and not any({"text", "row.text"} & {*columns} for columns in stored)
