"""Jobs that apply the text and vector operators to whole tables.

Each takes a session and the folder with the tables and returns a row for each document (or query vector).
Tokenizer files come from `tokenizers`, a folder that defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift.llm import (
    alignment,
    bpe,
    clustering,
    language,
    language_model,
    licenses,
    mixing,
    quality,
    sharding,
    simhash,
    toxicity,
    url_rules,
    vectors,
)
from fleetshift.llm.words import in_fold
from fleetshift.sources.tables import table_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def tokenizer(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The language of every document, by a model of the labelled documents outside the held-out quarter."""
    docs, held_out = read(spark, root, "documents"), in_fold("doc_id", 4, 2)
    model = language.fit_languages(docs.where(~held_out), tokenizer("piece_bpe_32k.model", tokenizers))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    docs = read(spark, root, "documents")
    codec = bpe.Codec(spark, tokenizer("byte_bpe_50k.json", tokenizers), bpe.frequent_words(docs))
    encoded = docs.select("doc_id", codec.encode_and_decode(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """The probability that each document is toxic, by a model of the labels outside the held-out quarter."""
    docs, held_out = read(spark, root, "documents"), in_fold("doc_id", 4, 2)
    model = toxicity.fit_toxicity(docs, read(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model)["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among those that near fingerprints link it to."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def judged_documents(spark: SparkSession, docs: DataFrame, tokenizers: str | None = None, key: str = "doc_id") -> DataFrame:
    """A row for each document: `key`, the figures `f` of its text, `base_failed` and `kept`, the verdict of all quality rules."""
    figures = quality.measure_text(spark, F.col("text"), tokenizer("piece_bpe_32k.model", tokenizers))
    measured = docs.select(key, "lang", figures.alias("f")).checkpoint()
    judged = quality.judge_tokens(measured, "f", F.coalesce("lang", "f.script"))
    failed = quality.too_little_text(F.col("f"))
    return judged.select(key, "f", failed.alias("base_failed"), (~failed & F.col("natural")).alias("kept"))


def document_quality(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    judged = judged_documents(spark, read(spark, root, "documents"), tokenizers)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    more = ["n_tokens", "chars_per_token", "byte_share", "entropy", "script"]
    return judged.select("doc_id", *(f"f.{c}" for c in counts), "base_failed", "kept", *(f"f.{c}" for c in more))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle; shards differ by one row at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size, crc = (F.octet_length(text) + 8).cast("long"), F.crc32(text.cast("binary"))
    rows = read(spark, root, "documents").select("doc_id", size.alias("size"), crc.alias("text_crc32")).checkpoint()
    placed = sharding.shuffle_into_shards(rows, "doc_id", shards)
    law = {"law": F.lit("rows"), "shard": F.col("shard").cast("int"), "slot": F.col("slot").cast("long")}
    return placed.withColumns(law | {"grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by word counts and by a neural model, learnt outside a held-out seventh."""
    docs, held_out = read(spark, root, "documents"), in_fold("doc_id", 7, 2)
    scored = language_model.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license notices of every document, with their place and how much of the notice is there."""
    found = read(spark, root, "documents").select("doc_id", licenses.find_licenses(F.col("text"))["notices"].alias("notices"))
    return found.select("doc_id", F.size("notices").alias("n_notices"), F.array_distinct("notices.license").alias("licenses"), "notices")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, beside the source's size and target."""
    sized = mixing.measure(read(spark, root, "documents"))
    plan = mixing.plan_sources(sized)
    taken = mixing.mix_sources(sized, plan).groupBy("row").agg(F.sum("words").alias("taken"))
    whole = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select("key", "row", "size", "source_size", "target")
    return whole.join(taken, "row", "left").select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def _every_fiftieth(key: str) -> Column:
    return F.col(key) % 50 == 0


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector, by cosine."""
    found = vectors.nearest_neighbours(read(spark, root, "embeddings"), _every_fiftieth("vec_id"))
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every vector of 64 finite components, with the spread of its cluster and of all clusters."""
    found = clustering.cluster_vectors(read(spark, root, "embeddings"))
    rows = found.rows.checkpoint()
    spread = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in found.centroids]
    clusters = [(i, spread.get(i, 0), sum(spread.values()), digest) for i, digest in enumerate(digests)]
    told = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(told), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, with its host, path and the written rule that decides."""
    return url_rules.judge_urls(read(spark, root, "pages"))


def document_alignments(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers align in every document, with a digest of the groups."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    models = (tokenizer(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align_texts(docs, *models).select("doc_id", "alignment.*")
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
