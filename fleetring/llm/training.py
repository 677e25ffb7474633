"""Choosing the labelled documents that a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all training: a fixed quarter of the ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``label, text`` of up to ``per_label`` documents of each label.

    ``labels`` has ``doc_id, label``.  The choice depends only on the ids.  The
    texts are read in a second pass that joins the chosen ids alone.
    """
    first = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= per_label).select("doc_id", "label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
