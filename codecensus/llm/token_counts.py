"""Token counts of a sentencepiece model, without tokenizing texts as a whole."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"
# Blanks with the word after them, a word after a line feed, or a line feed.
PRE_TOKEN = r" +[^ \n]*|[^ \n]+|\n"
REMEMBERED = 340_000
PART_BYTES = 1_000_000


class PieceCounter:
    """Counts a model's pieces for each distinct pre-token once.

    No piece of the model may reach over the border of two pre-tokens; that is
    tested. Each pre-token is so counted behind a line feed, whose own pieces
    are then taken off.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any("\n" in piece or BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError("the model has pieces that reach over white space")
        self.border = len(self.processor.encode("\n"))
        self.counts: dict[str, int] = {}

    def learn(self, tokens: Iterable[str]) -> None:
        """Count the pieces of pre-tokens not met before."""
        new = [token for token in tokens if token not in self.counts]
        if len(self.counts) + len(new) > REMEMBERED:  # start anew; memory stays bounded
            self.counts, new = {}, list(tokens)
        encoded = self.processor.encode(["\n" + token for token in new], num_threads=1)
        self.counts.update(zip(new, (len(ids) - self.border for ids in encoded), strict=True))

    def count(self, text: str) -> int:
        """The number of pieces of a text."""
        return int(self.count_each(pa.array([text], pa.string()))[0])

    def count_each(self, texts: pa.Array) -> np.ndarray:
        """The number of pieces of each text. Null and empty texts have none."""
        texts = texts.fill_null("")
        spaced = pc.binary_join_element_wise("", pc.replace_substring(texts, BLANK, " "), " ")
        # No text holds BLANK any more, so it can mark where a pre-token ends.
        tokens = pc.split_pattern(pc.replace_substring_regex(spaced, PRE_TOKEN, rf"\0{BLANK}"), BLANK)
        found = tokens.flatten().dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False)
        self.learn(distinct)
        counts = np.array([self.counts[token] for token in distinct], np.int64)
        so_far = np.append(0, np.cumsum(counts[found.indices]))
        return np.where(pc.equal(texts, ""), 0, np.diff(so_far[tokens.offsets]))


def in_parts(texts: pa.Array, size: int = PART_BYTES) -> list[pa.Array]:
    """The texts in parts of about `size` bytes, as splitting them takes several times their memory."""
    part = np.cumsum(pc.binary_length(texts.fill_null(""))) // size
    borders = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    return [texts.slice(start, end - start) for start, end in pairwise(borders)]


def token_count(model: bytes) -> Callable[[str], Column]:
    """A column function: text to its number of pieces, without begin or end marks.

    `model` is the content of a model file. Null and empty texts have none.
    Pre-tokens and their frequencies stay in the task that reads the text.
    """
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(model)
        for texts in batches:
            yield pa.array(np.concatenate([counter.count_each(part) for part in in_parts(texts)]), pa.int64())

    return count
