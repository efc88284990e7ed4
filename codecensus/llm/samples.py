"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def fold(key: str, folds: int):
    """The fold of a row: crc32 of its key as text, modulo `folds`."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_sample(labels: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """At most `per_label` (key, label) rows of each label, spread over the whole table.

    Rows are taken in the order of their key's hash, so the sample is the same
    on every run and does not depend on how the table is stored. Rows with a
    null key or label are left out. Each label is first limited within `PARTS`
    parts, so that the task that joins these never meets a whole label.
    """
    rows = (labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
            .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(PARTS))))
    for group in (("label", "part"), ("label",)):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("key"), "key")
        rows = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    return rows.select("key", "label")


def sampled_texts(docs: DataFrame, sample: DataFrame, key: str, text: str) -> DataFrame:
    """(text, label) of the sampled rows; the sample's size is bounded, so it is broadcast."""
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts.join(F.broadcast(sample), "key").select("text", "label")
