"""One function per job over a folder of corpus tables, `(spark, folder) -> DataFrame`.

The folder holds `documents`, `labels`, `benchmark`, `pages` and `embeddings` as
Parquet. Classifiers learn from part of the rows, told apart by a hash of their
id, and judge all of them; `held_out` marks the rows they did not learn from.
Tokenizer files are read from the folder that TOKENIZER_DIR names, unless given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codecensus.llm import byte_bpe, decontamination, language_id, language_model, quality, simhash, toxicity
from codecensus.llm import token_counts, url_filter, vector_search
from codecensus.llm.samples import fold

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0

URL_RULES = (
    url_filter.Rule(url_filter.ALLOW, "org", "/"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/es/"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/en/1"),
    url_filter.Rule(url_filter.ALLOW, "com", "/fr/"),
    url_filter.Rule(url_filter.BLOCK, "com", "/de/"),
)

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
# The split that the rank file was made with.
BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None) -> bytes:
    """The content of a tokenizer file; tasks get it with the code, not from their own disks."""
    return Path(tokenizers or os.environ["TOKENIZER_DIR"], name).read_bytes()


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with a score between 0 and 1."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    predict = language_id.language_of(language_id.fit_language_model(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep every page, by its URL."""
    pages = table(spark, folder, "pages").select(
        "page_id", "url", url_filter.host_of("url").alias("host"), url_filter.path_of("url").alias("path"))
    found = url_filter.url_verdict(URL_RULES)("url", "host", "path")
    return pages.select("page_id", "host", "path", found.alias("found")).select("page_id", "host", "path", "found.*")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.NeighbourModel:
    return quality.fit_quality_model(docs, labels.where(fold("doc_id", QUALITY_FOLDS) != QUALITY_HELD_OUT))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    return toxicity.fit_toxicity_model(docs, labels.where(fold("doc_id", TOXICITY_FOLDS) != TOXICITY_HELD_OUT))


def judged(docs: DataFrame, folds: int, held_out: int, score) -> DataFrame:
    return (docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document between 0 and 1."""
    docs = table(spark, folder, "documents")
    model = quality_model(docs, table(spark, folder, "labels"))
    return judged(docs, QUALITY_FOLDS, QUALITY_HELD_OUT, quality.quality_of(model)("text"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document between 0 and 1."""
    docs = table(spark, folder, "documents")
    model = toxicity_model(docs, table(spark, folder, "labels"))
    return judged(docs, TOXICITY_FOLDS, TOXICITY_HELD_OUT, toxicity.toxicity_of(model)("text"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of ten words that a benchmark item has too."""
    found = decontamination.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"),
                                              {"doc_id": F.col("doc_id")}, window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score and perplexity under a bigram model of all documents."""
    return language_model.score_documents(table(spark, folder, "documents"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every vector whose id is divisible by 50."""
    return vector_search.top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def count_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's bytes and sentencepiece tokens, and whether it exceeds a context of 4096 tokens."""
    count = token_counts.token_count(tokenizer_file(PIECE_MODEL, tokenizers))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return (table(spark, folder, "documents").select("doc_id", size.alias("n_bytes"), count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 4096))


def token_number(ids: str) -> Column:
    """How many packed 32-bit ids there are."""
    return F.shiftright(F.octet_length(ids), 2).cast("bigint")


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's number of byte-level BPE tokens, and digests of the ids and of the text decoded from them."""
    encoded = byte_bpe.bpe_encoded(tokenizer_file(BPE_RANKS, tokenizers), BPE_PATTERN)
    return (table(spark, folder, "documents").select("doc_id", encoded("text").alias("found"))
            .select("doc_id", token_number("found.ids").alias("n_tokens"),
                    F.sha2("found.ids", 256).alias("ids_sha256"), "found.decoded_sha256"))
