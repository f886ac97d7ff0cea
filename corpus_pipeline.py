"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept. All but the last return the columns of ``documents``.
Classifiers learn from the documents and labels of the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import jobs, language, mixing, packing, simhash, toxicity
from tillflow.llm.common import read_table, small_batches
from tillflow.session import materialize

# Texts of which fewer n-grams belong to any known language are in none of them.
LEAST_LANGUAGE_SHARE = 0.2


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are probably not toxic; null and empty texts stay."""
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic")
    train = read_table(spark, data_dir, "documents", "doc_id", "text")
    model = toxicity.learn_toxicity(train, labels, "doc_id", "text", "toxic")
    scored = toxicity.score_toxicity(docs, "text", model, into="_toxicity")
    return scored.where(F.col("_toxicity") < 0.5).select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus is labelled with; texts without letters go."""
    train = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = language.learn_languages(train, "doc_id", "text", "lang")
    found = language.identify(docs, "text", model, into=("_lang", "_share"))
    known = (F.col("_lang") != language.UNKNOWN) & (F.col("_share") >= LEAST_LANGUAGE_SHARE)
    return found.where(known).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Rows that repeat an id are one document. Rows without id all stay.
    """
    small_batches(spark)
    groups = simhash.near_duplicates(docs, "doc_id", "text", shingle=3, max_bits=3)
    firsts = groups.where("doc_id = component").select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix takes it: not at all, once or twice.

    Rows without id stay as they are.
    """
    small_batches(spark)
    mixed = mixing.mix(docs, "doc_id", "text", "source", **jobs.MIX)
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return taken.select(*docs.columns).union(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their place in a training sequence."""
    small_batches(spark)
    vocabulary = jobs.tokenizer_file("byte_bpe_50k.json")
    return packing.pack(docs, "doc_id", "text", vocabulary, jobs.SEQUENCE_TOKENS, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written and read again."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
