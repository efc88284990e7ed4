"""Text quality by votes of the most similar labelled texts.

Texts become vectors of two groups of terms: their words, hashed, and their style,
that is, which kinds of characters follow each other and how often a word repeats
the one before it. Both groups weigh the same. Latent semantic analysis of a
labelled sample reduces them to a few dimensions, where cosine similarity finds
the neighbours that vote.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codecensus.llm.samples import labelled_sample, sampled_texts
from codecensus.llm.text import hash_words, utf8_values, words

# Character kinds: lower case and beyond ASCII, upper case, digits, blanks, other
# control characters; each ASCII punctuation mark is a kind of its own.
KINDS = 37
KIND = np.full(256, 0, np.int64)
KIND[:32] = 4
KIND[127] = 4
KIND[[9, 10, 11, 12, 13, 32]] = 3
KIND[65:91] = 1
KIND[48:58] = 2
for place, mark in enumerate(string.punctuation):
    KIND[ord(mark)] = 5 + place
REPEATED = KINDS * KINDS
STYLES = REPEATED + 1
WORD_BITS = 12
TERMS = STYLES + (1 << WORD_BITS)
BLOCK = 1 << 20
ROWS = 256
# A term that occurs in a text, and how often.
COUNT = np.dtype([("term", "<u2"), ("count", "<f4")])


def text_terms(text: bytes) -> np.ndarray:
    """How often each pair of character kinds, a repeated word, and each class of words occurs."""
    counts = np.zeros(TERMS, np.float32)
    for start in range(0, len(text), BLOCK):  # blocks overlap by a byte, so no pair is lost
        kinds = KIND[np.frombuffer(text, np.uint8)[max(0, start - 1):start + BLOCK]]
        counts[:REPEATED] += np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=REPEATED)
    tokens = text.split()
    counts[REPEATED] = sum(map(bytes.__eq__, tokens, tokens[1:]))
    classes = (hash_words(words(text)) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    counts[STYLES:] = np.bincount(classes, minlength=1 << WORD_BITS)
    return counts


def packed(counts: np.ndarray) -> bytes:
    """Only the terms that occur, since a text has few of all terms."""
    terms = np.flatnonzero(counts)
    out = np.empty(len(terms), COUNT)
    out["term"], out["count"] = terms, counts[terms]
    return out.tobytes()


def unpacked(rows: list[bytes]) -> np.ndarray:
    """The counts of all terms, a row for each text."""
    counts = np.zeros((len(rows), TERMS), np.float32)
    for place, row in enumerate(rows):
        found = np.frombuffer(row, COUNT)
        counts[place, found["term"]] = found["count"]
    return counts


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, length, out=np.zeros_like(x), where=length > 0)


def weighted(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Rows of length 1 in which style and words have equal parts."""
    found = np.log1p(terms) * weights
    return unit_rows(np.hstack([unit_rows(found[:, :STYLES]), unit_rows(found[:, STYLES:])]))


def main_axes(x: np.ndarray, dimensions: int, steps: int = 12) -> np.ndarray:
    """The directions in which the rows of `x` extend most, by repeated projection."""
    axes = np.random.default_rng(7).normal(size=(x.shape[1], dimensions)).astype(np.float32)
    for _ in range(steps):
        axes = np.linalg.qr(x.T @ (x @ axes))[0]
    return axes


@dataclass
class NeighbourModel:
    """Labelled texts in the latent space, and how to bring others there."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, rows: list[bytes], labels: np.ndarray, dimensions: int, neighbours: int) -> NeighbourModel:
        """Learn from packed rows. They are weighted `ROWS` at a time, so that only the result is held in full."""
        texts_with = np.zeros(TERMS, np.int64)
        for row in rows:
            texts_with[np.frombuffer(row, COUNT)["term"]] += 1
        weights = np.log((1 + len(rows)) / (1 + texts_with)).astype(np.float32) + 1
        x = np.empty((len(rows), TERMS), np.float32)
        for start in range(0, len(rows), ROWS):
            x[start:start + ROWS] = weighted(unpacked(rows[start:start + ROWS]), weights)
        axes = main_axes(x, dimensions)
        share = np.bincount(labels, minlength=2) / max(len(labels), 1)
        votes = (0.5 / np.maximum(share, 1e-9))[labels].astype(np.float32) if len(labels) else np.zeros(0, np.float32)
        return cls(weights, axes, unit_rows(x @ axes), labels, votes, neighbours)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """For each row, the share of label 1 in its neighbours' votes.

        A vote weighs its similarity, and as much less as its label is frequent
        in the sample. Labelled texts that are as similar as the last neighbour vote
        too. Without a similar neighbour the score is 0.5.
        """
        if not len(self.vectors):
            return np.full(len(terms), 0.5)
        cosine = np.round(unit_rows(weighted(terms, self.weights) @ self.axes) @ self.vectors.T, 5)
        k = min(self.neighbours, len(self.vectors))
        last = np.partition(cosine, -k, axis=1)[:, -k:-k + 1 or None]
        near = np.where(cosine >= last, np.maximum(cosine, 0), 0)
        vote = near ** 8 @ np.column_stack([self.votes, self.votes * self.labels])
        return np.divide(vote[:, 1], vote[:, 0], out=np.full(len(terms), 0.5), where=vote[:, 0] > 0)


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                      key: str = "doc_id", per_label: int = 2000, dimensions: int = 48,
                      neighbours: int = 15) -> NeighbourModel:
    """Learn from at most `per_label` texts of each label (0 or 1; rows with a null are skipped).

    The counts of the terms that occur in the sample are all that reaches the driver.
    """
    @F.arrow_udf("binary")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([packed(text_terms(t)) for t in utf8_values(texts)], pa.binary())

    sample = labelled_sample(labels, key, label, per_label)
    rows = sampled_texts(docs, sample, key, text).select(terms("text").alias("x"), "label").toArrow()
    return NeighbourModel.fit(rows["x"].to_pylist(), np.array(rows["label"].to_pylist(), np.int64), dimensions,
                              neighbours)


def quality_of(model: NeighbourModel, block: int = ROWS) -> Callable[[str], Column]:
    """A column function: text to a score between 0 and 1, higher if label 1 is likelier.

    Every text is compared with every labelled one, `block` texts at a time. Null
    and empty texts have no similar neighbour and score 0.5.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.score(np.array([text_terms(t) for t in utf8_values(texts.slice(start, block))]))
                  for start in range(0, len(texts), block)]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score
