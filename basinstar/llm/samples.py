"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int]) -> DataFrame:
    """Texts and labels (``text, label``) of at most ``most[v]`` documents for each label value ``v``.

    Documents are picked by a hash of their id, so the sample is the same on
    every run and independent of storage order. Rows without a label or text
    are left out. Only ids and labels are picked from; the texts are then read
    with one broadcast join, whose side holds at most ``sum(most.values())`` rows.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    picked = None
    for value, bound in most.items():
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)
        picked = part if picked is None else picked.unionByName(part)
    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(picked), "doc_id").select("text", "label")
