import random

from pyspark.sql import functions as F
from tests.conftest import source

from codecensus.llm import jobs
from codecensus.llm.decontamination import benchmark_overlap, without_benchmark
from codecensus.llm.text import words


def plain_overlap(text, items, window=10):
    """(words, words in a shared passage, item ids) by trying every window."""
    tokens, hit, found = words((text or "").encode()), set(), set()
    for item, other in items:
        wanted = words((other or "").encode())
        size = min(window, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else ()
        for i in range(len(tokens) - size + 1 if size else 0):
            if tuple(tokens[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(tokens), len(hit), sorted(found)


def test_documents_against_every_window(spark):
    folder = source("sf0.01")
    items = [tuple(r) for r in jobs.table(spark, folder, "benchmark").select("item_id", "text").collect()]
    docs = jobs.table(spark, folder, "documents")
    found = benchmark_overlap(docs, jobs.table(spark, folder, "benchmark"), {"doc_id": F.col("doc_id")}).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(found) == len(texts) and any(r["n_hit"] for r in found)
    for r in found:
        assert (r["n_words"], r["n_hit"], r["items"]) == plain_overlap(texts[r["doc_id"]], items)


def test_passages_of_few_different_words(spark):
    """Made-up texts over three words, so that hashes tie and passages overlap."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 4, 9, 10, 11, 15, 40, 40])] + [(9, None), (10, "A a, a A!")]
    docs = [(i, text(rng.randint(0, 120))) for i in range(60)] + [(60, None), (61, "a " * 300)]
    items = [x for x in items if x[0] != 1]
    found = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string"), {"doc_id": F.col("doc_id")})
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == {
        i: plain_overlap(t, items) for i, t in docs}


def test_odd_rows(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "no ID"), (2, "again the same words"), (None, "one")], "item_id long, text string")
    kept = without_benchmark(odd_documents, items)
    assert kept.columns == odd_documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 6, 9, 10, 11, 12, 13, 14]
    assert without_benchmark(odd_documents, items.limit(0)).count() == odd_documents.count()
    assert without_benchmark(no_documents, items).count() == 0
