"""From raw documents to a tokenized training mix.

Documents pass five stages, each written as Parquet and read again: those without a recognised language and
those of low quality go, one of each group of near duplicates stays, sources are mixed to target weights and
the mix is tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift.llm import bpe, language, mixing, simhash
from fleetshift.llm.queries import judged_documents, tokenizer
from fleetshift.llm.words import number_rows, row_digest
from fleetshift.sources.storage import new_version, shared_dir
from fleetshift.sources.tables import table_path


def keep_recognised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents for which one language is likelier than all others together; texts without a letter go."""
    model = language.fit_languages(docs, tokenizer("piece_bpe_32k.model", None))
    found = docs.select(F.struct("*").alias("row"), language.predict_language(F.col("text"), model).alias("found"))
    return found.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") > 0.5)).select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judged_documents(spark, docs.select(F.struct("*").alias("row"), "text", "lang"), key="row")
    return judged.where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; ids may be null or repeat."""
    rows, number = number_rows(docs)
    found = simhash.near_duplicates(rows, number).select(number, "component").join(rows.select(number, "doc_id"), number)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", number))[number]
    return rows.join(found.groupBy("component").agg(first.alias(number)), number, "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents in the order of the mix, repeated as often as it takes them.

    Equal rows share a digest; each is taken on its own, and one of them supplies the text.
    """
    rows = docs.select(F.struct("*").alias("row"), row_digest(docs).alias("digest"))
    sized = mixing.measure(rows, "row.doc_id", "row.text", "row.source", row="digest")
    taken = mixing.mix_sources(sized, mixing.plan_sources(sized))
    texts = rows.dropDuplicates(["digest"]).select("row.*", "digest")
    return mixing.mixed_texts(texts, taken, "digest", by="row", whole=True).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same text."""
    codec = bpe.Codec(spark, tokenizer("byte_bpe_50k.json", None), bpe.frequent_words(docs))
    coded = docs.select("doc_id", "lang", "source", "text", codec.encode_and_decode(F.col("text")).alias("coded"))
    same = F.col("coded.text") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", F.size("coded.ids").alias("n_tokens"), "coded.ids", same.alias("decodes"))


STAGES = [
    ("language", keep_recognised),
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; each stage's result stays in the shared folder of the session."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), f"{shared_dir(spark)}/corpus/{new_version()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
