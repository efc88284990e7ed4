"""From raw documents to token ids for training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame. It is written as
Parquet, and the next stage reads it. All but the last keep the columns of
`documents`. The order puts cheap per-document filters before those that shuffle:

1. quality: drop documents that read like junk.
2. toxicity: drop toxic documents.
3. near_duplicates: of each group of near-duplicates, keep the smallest id.
4. decontamination: drop documents that share ten words in a row with a benchmark item.
5. token_ids: encode what is left, and check that it decodes to the same text.

A document without text is no junk, not toxic and shares no passage; the first
such document stays, with no ids. Rows with a null id are filtered like others,
but never count as near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codecensus.llm import byte_bpe, decontamination, jobs, quality, simhash, toxicity
from codecensus.llm.text import written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least 0.5."""
    model = jobs.quality_model(docs, jobs.table(spark, folder, "labels"))
    return docs.where(quality.quality_of(model)("text") >= 0.5)


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5."""
    model = jobs.toxicity_model(docs, jobs.table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_of(model)("text") < 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontamination.without_benchmark(docs, jobs.table(spark, folder, "benchmark"), window=10)


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids, intact): packed 32-bit ids, and whether they decode to the text."""
    encoded = byte_bpe.bpe_encoded(jobs.tokenizer_file(jobs.BPE_RANKS, None), jobs.BPE_PATTERN)
    intact = F.col("found.decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)
    return (docs.select("doc_id", "text", encoded("text").alias("found"))
            .select("doc_id", jobs.token_number("found.ids").alias("n_tokens"),
                    F.col("found.ids").alias("token_ids"), intact.alias("intact")))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("token_ids", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
