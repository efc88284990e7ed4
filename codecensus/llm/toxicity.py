"""Toxicity by a factorization machine over hashed words.

Beside a weight for each term, every term has a short vector; the product of two
such vectors is the weight of the pair. The machine so learns that an insult next
to the mention of a group is worse than either, which additive weights miss.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codecensus.llm.samples import labelled_sample, sampled_texts
from codecensus.llm.text import hash_words, utf8_values, words

HASH_BITS = 20
PAIR_BLOCK = 256


def text_terms(text: bytes) -> np.ndarray:
    """The distinct hashed words of a text."""
    return np.unique((hash_words(list(set(words(text)))) >> np.uint64(64 - HASH_BITS)).astype(np.int32))


def chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


@dataclass
class Incidence:
    """Which terms each row has, as (row, column) pairs in the order of rows."""

    row: np.ndarray
    column: np.ndarray
    height: int
    width: int

    @classmethod
    def of(cls, rows: list[np.ndarray]) -> tuple[Incidence, np.ndarray]:
        """The rows' terms, and the term that each column stands for."""
        terms, column = np.unique(np.concatenate([np.zeros(0, np.int32), *rows]), return_inverse=True)
        return cls(np.repeat(np.arange(len(rows)), [len(r) for r in rows]), column, len(rows), len(terms)), terms

    def only(self, chosen: np.ndarray) -> Incidence:
        """The same rows with the chosen columns alone."""
        kept = chosen[self.column]
        return Incidence(self.row[kept], (np.cumsum(chosen) - 1)[self.column[kept]], self.height, int(chosen.sum()))

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """For each row, the sum of its columns' values."""
        return np.column_stack([np.bincount(self.row, v[self.column], self.height) for v in values.T]).astype(np.float32)

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        """For each column, the sum of its rows' values."""
        return np.column_stack([np.bincount(self.column, v[self.row], self.width) for v in values.T]).astype(np.float32)


def telling_terms(terms: Incidence, labels: np.ndarray, least_z: float) -> np.ndarray:
    """Which terms differ in their share of texts between the labels by more than chance."""
    with_label = [np.bincount(terms.column[labels[terms.row] == label], minlength=terms.width) for label in (0, 1)]
    n0, n1 = (max(int((labels == label).sum()), 1) for label in (0, 1))
    share = (with_label[0] + with_label[1] + 1) / (n0 + n1 + 2)
    z = np.abs(with_label[1] / n1 - with_label[0] / n0) / np.sqrt(share * (1 - share) * (1 / n0 + 1 / n1))
    return z >= least_z


def telling_pairs(terms: Incidence, labels: np.ndarray, expected: np.ndarray, least_z: float) -> np.ndarray:
    """Which terms form a pair whose texts have label 1 more or less often than `expected`, by more than chance.

    A pair of n texts deviates by at most the square root of n, so terms with fewer
    than `least_z` squared texts can't be in such a pair and are passed over.
    """
    error = (labels - expected).astype(np.float32)
    spread = np.maximum(error ** 2, expected * (1 - expected)).astype(np.float32)
    often = np.flatnonzero(np.bincount(terms.column, minlength=terms.width) >= least_z ** 2)
    place = np.full(terms.width, -1)
    place[often] = np.arange(len(often))
    found = place[terms.column] >= 0
    has = np.zeros((len(labels), len(often)), bool)
    has[terms.row[found], place[terms.column[found]]] = True
    telling = np.zeros(len(often), bool)
    for i in range(0, len(often), PAIR_BLOCK):
        left = has[:, i:i + PAIR_BLOCK].T.astype(np.float32)
        for j in range(i, len(often), PAIR_BLOCK):
            right = has[:, j:j + PAIR_BLOCK].astype(np.float32)
            far = ((left * error) @ right) ** 2 >= least_z ** 2 * np.maximum((left * spread) @ right, 1e-6)
            if i == j:
                np.fill_diagonal(far, False)
            telling[i:i + PAIR_BLOCK] |= far.any(1)
            telling[j:j + PAIR_BLOCK] |= far.any(0)
    out = np.zeros(terms.width, bool)
    out[often[telling]] = True
    return out


@dataclass
class FactorizationMachine:
    """A bias, a weight per term, and a vector per term for the pairs."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, factors: int = 4, least_z: float = 4.0,
            least_pair_z: float = 6.0) -> FactorizationMachine:
        """Learn from the terms that tell the labels apart alone, then add those that do so only in pairs.

        The pairs are sought in what the first terms leave unexplained. They need
        stronger evidence, as there are far more of them.
        """
        every, terms = Incidence.of(rows)
        chosen = telling_terms(every, labels, least_z)
        model = cls.descend(every.only(chosen), terms[chosen], labels, factors)
        if len(np.unique(labels)) < 2:
            return model
        odds = np.log((labels == 1).sum() / (labels == 0).sum())  # the fit weighs both labels alike
        expected = chance(model.margins(every.only(chosen)) + odds)
        paired = telling_pairs(every, labels, expected, least_pair_z) & ~chosen
        if not paired.any():
            return model
        chosen |= paired
        return cls.descend(every.only(chosen), terms[chosen], labels, factors)

    @classmethod
    def descend(cls, x: Incidence, terms: np.ndarray, labels: np.ndarray, factors: int, steps: int = 300,
                penalty: float = 2e-4) -> FactorizationMachine:
        """Minimize the logistic loss by Adam steps over all rows."""
        rng = np.random.default_rng(7)
        theta = np.column_stack([np.zeros(x.width), rng.normal(0, 0.02, (x.width, factors))]).astype(np.float32)
        bias, mean, square = 0.0, np.zeros(theta.size + 1), np.zeros(theta.size + 1)
        share = np.where(labels == 1, 0.5 / max((labels == 1).sum(), 1), 0.5 / max((labels == 0).sum(), 1))
        for step in range(1, steps + 1 if len(labels) else 1):
            model = cls(terms, bias, theta[:, 0], theta[:, 1:])
            error = (share * (chance(model.margins(x)) - labels)).astype(np.float32)
            sums = x.row_sums(model.factors)
            pull = x.column_sums(np.column_stack([error, error[:, None] * sums]))
            pull[:, 1:] -= model.factors * pull[:, :1]
            grad = np.concatenate([[error.sum()], (pull + penalty * theta).ravel()])
            mean = 0.9 * mean + 0.1 * grad
            square = 0.99 * square + 0.01 * grad ** 2
            move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            bias -= float(move[0])
            theta = theta - move[1:].reshape(theta.shape).astype(np.float32)
        return cls(terms, bias, theta[:, 0], theta[:, 1:])

    def margins(self, x: Incidence) -> np.ndarray:
        """The log odds of label 1 for each row of `x`, whose columns are the model's terms."""
        own = self.weights - 0.5 * (self.factors ** 2).sum(1)  # a term's own square is no pair
        found = x.row_sums(np.column_stack([own, self.factors]))
        return self.bias + found[:, 0] + 0.5 * (found[:, 1:] ** 2).sum(1)

    def score(self, row: np.ndarray) -> float:
        """The probability of label 1 for a text's terms."""
        own = np.isin(self.terms, row, assume_unique=True)
        v = self.factors[own]
        margin = self.bias + self.weights[own].sum() + 0.5 * (v.sum(0) ** 2 - (v ** 2).sum(0)).sum()
        return float(chance(margin))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text",
                       key: str = "doc_id", per_label: int = 4000) -> FactorizationMachine:
    """Learn from at most `per_label` texts of each label (0 or 1; rows with a null are skipped).

    The driver gets the distinct hashed words of the sampled texts, at most 2**20 a text.
    """
    @F.arrow_udf("binary")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([text_terms(t).tobytes() for t in utf8_values(pc.utf8_lower(texts))], pa.binary())

    sample = labelled_sample(labels, key, label, per_label)
    rows = sampled_texts(docs, sample, key, text).select(terms("text").alias("x"), "label").toArrow()
    return FactorizationMachine.fit([np.frombuffer(v.as_py(), np.int32) for v in rows["x"]],
                                    np.array(rows["label"].to_pylist(), np.int64))


def toxicity_of(model: FactorizationMachine) -> Callable[[str], Column]:
    """A column function: text to a score between 0 and 1, higher if toxicity is likelier.

    Null and empty texts have no terms; their score is that of the bias alone.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text_terms(t)) for t in utf8_values(pc.utf8_lower(texts))], pa.float64())

    return score
