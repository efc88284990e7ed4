"""Language identification in two steps: the family first, then the language within it.

A linear classifier over hashed character trigrams picks the family; support
vector machines, one for each pair of languages of that family, then vote.
Closely related languages are so separated by weights learned on them alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codecensus.llm.samples import labelled_sample, sampled_texts
from codecensus.llm.text import utf8_values

UNDETERMINED = "und"

# Families of widely written languages; any other language is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "bg": "slavic", "cs": "slavic", "hr": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}

DIMENSIONS = 1 << 13
# Letters keep their lower-case byte, everything else in ASCII becomes a blank.
LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)
BLOCK = 1 << 20


def trigram_vector(text: bytes) -> np.ndarray:
    """Square roots of trigram shares, hashed to a fixed length: a unit vector, or zeros without letters.

    Capitals count as their small letters.
    """
    text = text.decode(errors="replace").lower().encode()
    counts = np.zeros(DIMENSIONS)
    for start in range(0, len(text), BLOCK):  # blocks overlap by two bytes, so no trigram is lost
        codes = LETTERS[np.frombuffer(text, np.uint8)[max(0, start - 2):start + BLOCK]]
        if len(codes) < 3:
            continue
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        grams = ((a << 16 | b << 8 | c) * np.uint32(2654435761)) >> np.uint32(19)
        lettered = (a != 32).view(np.int8) + (b != 32) + (c != 32) >= 2
        counts += np.bincount(grams[lettered], minlength=DIMENSIONS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def linear_svm(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (the last one is the bias) that minimize the squared hinge loss, both classes weighing the same."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    sign = sign.astype(x.dtype)
    share = np.where(sign > 0, 0.5 / max((sign > 0).sum(), 1), 0.5 / max((sign < 0).sum(), 1)).astype(x.dtype)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):  # gradient steps with momentum; rows have a length of at most sqrt(2)
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - np.float32(0.25) * (np.float32(2 * penalty) * ahead - 2 * (share * sign * slack) @ x)
        ahead = new + np.float32(step / (step + 3)) * (new - weights)
        weights = new
    return weights


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-4 * np.clip(margin, -50, 50)))


@dataclass
class LanguageModel:
    """Languages by family, one weight row per family, and one per pair of languages in a family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, languages: list[str], families: Mapping[str, str]) -> LanguageModel:
        """Fit on trigram vectors and their languages."""
        y, grouped = np.array(languages, dtype=object), {}
        for language in sorted(set(languages)):
            grouped.setdefault(families.get(language, language), []).append(language)
        groups = [grouped[name] for name in sorted(grouped)]
        family = [linear_svm(x, np.where(np.isin(y, g), 1.0, -1.0)) for g in groups] if len(groups) > 1 else []
        pairs = {}
        for a, b in (pair for g in groups for pair in combinations(g, 2)):
            rows = np.isin(y, [a, b])
            pairs[a, b] = linear_svm(x[rows], np.where(y[rows] == a, 1.0, -1.0))
        return cls(groups, np.array(family).reshape(len(family), DIMENSIONS + 1), pairs)

    def predict(self, vector: np.ndarray) -> tuple[str, float]:
        """The language with most votes in the best family, and a score between 0 and 1."""
        if not self.families:
            return UNDETERMINED, 0.0
        vector, best, score = np.append(vector, 1), 0, 1.0
        if len(self.families) > 1:
            belief = sigmoid(self.family_weights @ vector)
            best = int(belief.argmax())
            score = float(belief[best] / belief.sum())
        votes = dict.fromkeys(self.families[best], 0.0)
        for a, b in combinations(votes, 2):
            first = float(sigmoid(self.pair_weights[a, b] @ vector))
            votes[a] += first
            votes[b] += 1 - first
        language = max(votes, key=votes.get)
        return language, score * votes[language] / (len(votes) - 1) if len(votes) > 1 else score


def fit_language_model(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                       per_language: int = 1000, families: Mapping[str, str] = FAMILIES) -> LanguageModel:
    """Learn from at most `per_language` texts of every language in `docs`.

    Only the sample's fixed-length vectors reach the driver. Rows without a
    language or key are not learned from.
    """
    sample = labelled_sample(docs, key, language, per_language)

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        return pa.array([trigram_vector(t).astype(np.float16).tobytes() for t in utf8_values(texts)], pa.binary())

    rows = sampled_texts(docs, sample, key, text).select(vector("text").alias("x"), "label").toArrow()
    x = np.array([np.frombuffer(v.as_py(), np.float16) for v in rows["x"]], np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel.fit(x, rows["label"].to_pylist(), families)


def language_of(model: LanguageModel) -> Callable[[str], Column]:
    """A column function: text to struct(language, score).

    A null text and one without any letter are `und` with score 0, and so is
    every text if nothing was learned.
    """
    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        found = [model.predict(trigram_vector(t)) if has else (UNDETERMINED, 0.0)
                 for t, has in zip(utf8_values(texts), lettered, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["language", "score"])

    return predict
