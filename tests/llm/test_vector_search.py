import math
import random

from pyspark.sql import functions as F
from tests.conftest import source

from codecensus.llm import jobs
from codecensus.llm.vector_search import top_inner_products


def plain_search(rows, asks, k):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows
               if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in filter(asks, vectors):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items()
                        if i != q and len(v) == len(vectors[q]))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_embeddings_against_all_products(spark):
    rows = [(r["vec_id"], r["embedding"]) for r in jobs.table(spark, source("sf0.01"), "embeddings").collect()]
    found = {tuple(r) for r in jobs.search_vectors(spark, source("sf0.01")).collect()}
    assert found == plain_search(rows, lambda i: i % 50 == 0, 5)


def test_ties_blocks_and_odd_vectors(spark):
    """Made-up vectors with many equal products, dealt into small blocks."""
    rng = random.Random(5)
    rows = [(i, [float(rng.randint(-1, 1)) for _ in range(6)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [math.nan] * 6), (303, [math.inf] * 6), (304, []), (305, [1.0]),
             (306, [2.0]), (307, [0.5, 1.5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_inner_products(frame, F.col("vec_id") % 3 == 0, k=4, query_block=20, block=50)
    assert {tuple(r) for r in found.collect()} == plain_search(rows, lambda i: i % 3 == 0, 4)
    assert top_inner_products(frame.limit(0), F.lit(True)).count() == 0
