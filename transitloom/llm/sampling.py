"""Bounded sampling of labelled documents for training the quality models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``draw``, ``text`` and ``label`` for a deterministic sample of at most ``max_rows`` labelled documents.

    ``draw`` is a hash of ``doc_id``, and the smallest hashes are selected. A document with multiple labels gets
    the lowest. Null labels and labels with no matching document are ignored. The sampled ids are few enough to
    broadcast, which avoids shuffling the text of unsampled documents.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("draw", "label").agg(F.max("text").alias("text"))
