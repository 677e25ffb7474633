"""From raw documents to packed training sequences.

Each stage is a function of a session, the documents that the stage before it
kept and the folder of tables.  Its result is written and read back, so every
stage starts from files and a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetring.llm import jaccard_join, line_dedup, mixing, packing, quality
from fleetring.llm.queries import tokenizer
from fleetring.llm.tables import read_table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return quality.score(docs, model, score_col="_score").where(F.col("_score") >= quality.THRESHOLD).drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many documents repeat; ``n_chars`` follows the text."""
    cleaned = line_dedup.drop_repeated_lines(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates; rows without an id stay."""
    groups = jaccard_join.link_similar(docs)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(others, F.col("doc_id") == F.col("_other"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that mixes their sources by weight, numbered by ``turn``."""
    return mixing.mix_sources(docs).drop("block", "start")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences that follow their turns."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), turn_col="turn").drop("turn")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus-stage")
    return docs
