"""Runnable corpus jobs: each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    conversations,
    html_text,
    language,
    language_model,
    merkle,
    mixing,
    nearest,
    packing,
    simhash,
    token_files,
    tokens,
    toxicity,
    vector_links,
)
from tillflow.llm.common import fold, read_table
from tillflow.session import materialize, new_work_dir


# Tokens of one training sequence.
SEQUENCE_TOKENS = 2048
# Sources weigh 5, 2 and 1 in turn and share 150 % of all words, none more than twice its own.
MIX = {"weights": [5, 2, 1], "share": 1.5, "most": 2}


def tokenizer_file(name: str) -> str:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    counted = tokens.count_tokens(docs, "text", tokenizer_file("word_bpe_49k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into training sequences."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return packing.pack(
        docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents: three-word shingles, up to three differing bits."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = simhash.near_duplicates(docs, "doc_id", "text", shingle=3, max_bits=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(
        "doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the training mix takes from every document, repeats counted."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    mixed = mixing.mix(docs, "doc_id", "text", "source", **MIX)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.learn_languages(docs.where(~held_out), "doc_id", "text", "lang")
    found = language.identify(docs.select("doc_id", "text"), "text", model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    found = html_text.extract(pages, "html")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.learn_toxicity(docs, labels.where(~held_out), "doc_id", "text", "toxic")
    scored = toxicity.score_toxicity(docs, "text", model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest.nearest(rows, "vec_id", "embedding", every=50, count=5)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all embeddings: cosine of 0.9 or more."""
    rows = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    found = vector_links.link_vectors(rows, "vec_id", "embedding", threshold=0.9)
    component = F.col("component").alias("component_id")
    return found.select("vec_id", "n_links", component, (F.col("vec_id") == component).alias("kept"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return language_model.score(docs, "doc_id", "text", fold(F.col("doc_id"), 10) == 0)


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to seekable files and read every document back."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    definition, folder = tokenizer_file("byte_bpe_50k.json"), new_work_dir(spark, "tokens")
    files = token_files.write_documents(docs, "doc_id", "text", definition, end_id=2, folder=folder)
    listed = token_files.list_documents(files, docs.schema["doc_id"].dataType.simpleString())
    ids = F.col("ids")
    return token_files.read_documents(listed).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length(ids) / 4).cast("long").alias("n_tokens"),
        F.crc32(ids).alias("ids_crc32"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked after a third of the texts were put in lower case."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, data_dir, "documents", *columns)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    claimed = F.when(fold(F.col("doc_id"), 3) == 0, merkle.leaf(*columns[:-1], lowered))
    leaves = docs.select("doc_id", "lang", merkle.leaf(*columns).alias("leaf"), claimed.alias("claimed"))
    proved = merkle.prove(leaves, "doc_id", "lang", "leaf", "claimed")
    return proved.select(
        F.col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(F.col("proof").cast("binary"), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared openings of all conversations, after every fifth one lends its opening to the next four."""
    turns = read_table(spark, data_dir, "conversations", "conv_id", "turn", "role", "text")
    placed = materialize(conversations.place_turns(turns, "conv_id", "turn", "role", "text"), "placed")
    opening = fold(F.col("conversation"), 9)
    joined, lengths = conversations.share_openings(placed, 5, opening)
    return conversations.prefix_tree(materialize(joined, "joined"), lengths).select(
        F.col("first").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        "ends_sha256",
    )
