import math
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from tests.conftest import source

from codecensus.llm import jobs, quality
from codecensus.llm.quality import fit_quality_model, quality_of
from codecensus.llm.toxicity import fit_toxicity_model, text_terms, toxicity_of


def held_out_rates(found, labels, label):
    """Of the held-out rows, the share found right for each label."""
    rows = found.join(labels, "doc_id").where("held_out").select("predicted", label).collect()
    return [sum(p == y for p, y in rows if y == value) / sum(y == value for _, y in rows) for value in (0, 1)]


def test_quality_of_held_out_documents(spark):
    labels = jobs.table(spark, source("sf0.1"), "labels")
    junk, good = held_out_rates(jobs.score_quality(spark, source("sf0.1")), labels, "quality")
    assert junk > 0.95 and good > 0.97


def test_toxicity_of_held_out_documents(spark):
    labels = jobs.table(spark, source("sf0.1"), "labels")
    harmless, toxic = held_out_rates(jobs.score_toxicity(spark, source("sf0.1")), labels, "toxic")
    assert harmless > 0.97 and toxic > 0.7


def test_pairs_of_terms_count_more_than_their_sum(spark):
    """Made-up texts: an insult is toxic only next to the mention of a group."""
    texts = [("rude", 0), ("folk", 0), ("rude folk", 1), ("calm", 0)]
    rows = [(i, f"{t} word{i % 7}", y) for i, (t, y) in enumerate(texts * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity_of(fit_toxicity_model(docs.drop("toxic"), docs.drop("text")))
    found = docs.select("toxic", score("text").alias("score")).collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in found)


@pytest.fixture(scope="module")
def two_vocabularies(spark):
    """Made-up texts whose words have one length and form, but come from an advertiser's list if quality is 0."""
    rng = random.Random(3)
    made = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(size)] for size in (60, 400)]
    return spark.createDataFrame([(i, " ".join(rng.choices(made[i % 2], k=40)), i % 2) for i in range(900)],
                                 "doc_id long, text string, quality int")


def test_quality_by_vocabulary_alone(two_vocabularies):
    taught = two_vocabularies.where("doc_id < 500")
    score = quality_of(fit_quality_model(taught.drop("quality"), taught.drop("text")))
    found = two_vocabularies.where("doc_id >= 500").select("quality", score("text").alias("score")).collect()
    assert sum((r["score"] >= 0.5) == bool(r["quality"]) for r in found) > 0.97 * len(found)


def test_quality_sample_is_held_once(two_vocabularies):
    """Fitting needs little memory beyond the weighted terms of the sample."""
    tracemalloc.start()
    try:
        fit_quality_model(two_vocabularies.drop("quality"), two_vocabularies.drop("text"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 3 * 900 * quality.TERMS * 4


def test_quality_against_a_plain_vote(two_vocabularies):
    model = fit_quality_model(two_vocabularies.drop("quality"), two_vocabularies.drop("text"))
    for text, found in two_vocabularies.limit(50).select("text", quality_of(model)("text")).collect():
        own = quality.weighted(quality.text_terms(text.encode())[None], model.weights)[0] @ model.axes
        cosines = [round(float(own @ v / np.linalg.norm(own)), 5) for v in model.vectors]
        last = sorted(cosines)[-model.neighbours]
        votes = [(c ** 8 * vote, label) for c, vote, label in zip(cosines, model.votes, model.labels, strict=True)
                 if c >= max(last, 0)]
        assert found == pytest.approx(sum(v for v, label in votes if label) / sum(v for v, _ in votes), abs=0.02)


@pytest.fixture(scope="module")
def neutral_words(spark):
    """Made-up texts that are toxic if they hold both or neither of two words, each of which is as common in either label."""
    rng, rows = random.Random(5), []
    for i in range(1200):
        first, second = rng.random() < 0.5, rng.random() < 0.5
        text = rng.choices([f"word{n}" for n in range(300)], k=30) + ["rude"] * first + ["folk"] * second
        rows.append((i, " ".join(rng.sample(text, len(text))), int(first == second)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_pairs_of_words_that_tell_nothing_alone(neutral_words):
    taught = neutral_words.where("doc_id < 800")
    score = toxicity_of(fit_toxicity_model(taught.drop("toxic"), taught.drop("text")))
    found = neutral_words.where("doc_id >= 800").select("toxic", score("text").alias("score")).collect()
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in found) > 0.98 * len(found)


def test_toxicity_against_a_plain_sum_over_pairs(spark, neutral_words):
    model = fit_toxicity_model(neutral_words.drop("toxic"), neutral_words.drop("text"))
    place = {int(term): i for i, term in enumerate(model.terms)}
    for text, found in neutral_words.limit(50).select("text", toxicity_of(model)("text")).collect():
        own = [place[t] for t in text_terms(text.encode()).tolist() if t in place]
        margin = model.bias + sum(float(model.weights[i]) for i in own)
        margin += sum(float(model.factors[i] @ model.factors[j]) for i, j in combinations(own, 2))
        assert found == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-4)


def test_odd_texts_and_nothing_to_learn(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(4, 1, 0), (7, 0, 1), (10, None, 1), (None, 1, 1), (99, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    for taught in (labels, labels.limit(0)):
        for score in (quality_of(fit_quality_model(odd_documents, taught)),
                      toxicity_of(fit_toxicity_model(odd_documents, taught))):
            found = [r[0] for r in odd_documents.select(score("text")).collect()]
            assert len(found) == odd_documents.count() and all(0 <= s <= 1 for s in found)
            assert no_documents.select(score("text")).count() == 0
