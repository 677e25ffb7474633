"""Jobs over a folder of tables, one function per corpus operator.

Each takes a session and a folder that holds ``documents`` (and ``labels``,
where a model is trained) as Parquet tables and applies its operator to the
whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetring.llm import collocations, exact_dedup, jaccard_join, language, licenses, line_dedup, mixing, packing, quality, repeat_index, secrets, whitening
from fleetring.llm.tables import read_table
from fleetring.llm.training import held_out


def tokenizer(name: str) -> str:
    """The path of a public tokenizer's file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in packed training sequences."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), keep_ids=False).drop("ids")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document lost to the corpus-wide line deduplication."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of exact copies and the copy that stays."""
    return exact_dedup.find_exact_copies(read_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score by a classifier trained on the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality.train(docs, read_table(spark, folder, "labels")))
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by a model trained on the documents with a known one."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs, tokenizer("piece_bpe_32k.model"))
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group by links of at least 85 % common four-word runs."""
    return jaccard_join.link_similar(read_table(spark, folder, "documents"), words=4, percent=85)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes each document loses to passages that stand earlier in the corpus."""
    cleaned = repeat_index.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a corpus that mixes its sources by weight."""
    return mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place along the main directions of all distinct ones."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    whitened, model, error = whitening.whiten(vectors)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many assigned, access-key and hexadecimal secrets each document holds, and where all kinds lie."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(listed(base).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest, listed(F.col("secrets")).alias("spans"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = collocations.top_collocations(collocations.score_phrases(collocations.frequent_phrases(docs)))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
