"""Byte-level BPE encoding of whole batches of words at once, and decoding.

An inverted index lists, for every block of merges, where their pairs of tokens
stand in all words. The merges are then applied in rank order: block by block, each
word's lowest merge at all its places, until no pair of the block is left. Only the
two neighbours of a merged pair change in the index.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_AT_ONCE = 20_000
REMEMBERED = 500_000
CHARACTERS_AT_ONCE = 2_000_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Runs:
    """Runs of values of different sizes, kept one after another in one array."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.starts = np.cumsum(sizes) - sizes

    def __add__(self, other: Runs) -> Runs:
        return Runs(np.concatenate((self.values, other.values)), np.concatenate((self.sizes, other.sizes)))

    def take(self, which: np.ndarray) -> np.ndarray:
        """The values of the runs with these numbers, in this order."""
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        return self.values[np.repeat(self.starts[which] - ends + sizes, sizes) + np.arange(sizes.sum())]


class MergeTable:
    """What each pair of tokens merges to. A token's id is its rank.

    Pairs are keyed by `left * base + right`. Two more ids, which merge with
    nothing, mark the borders of words and the places that merges have emptied.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values(), default=-1) + 1
        self.border, self.empty, self.base = self.size, self.size + 1, self.size + 2
        token_of = {rank: token for token, rank in ranks.items()}
        tokens = [token_of.get(rank, b"") for rank in range(self.size)]
        self.tokens = Runs(np.frombuffer(b"".join(tokens), "u1"), np.array([len(token) for token in tokens], int))
        # Low ranks have the most places, so their blocks are small. `size`, for no merge, lies beyond the last block.
        self.block_of = np.sqrt(np.arange(self.size + 1)).astype("i2")
        self.block_of[self.size] += 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        merges = sorted((ranks[token[:cut]] * self.base + ranks[token[cut:]], rank)
                        for token, rank in ranks.items() for cut in range(1, len(token))
                        if token[:cut] in ranks and token[cut:] in ranks)
        self.pairs, self.merged = np.array([*merges, (self.base ** 2, self.size)]).T.copy()
        # Merges whose token can form a pair that comes before them.
        left, right = np.divmod(self.pairs[:-1], self.base)
        self.reopens = np.zeros(self.size, bool)
        self.reopens[left[self.merged[:-1] < left]] = self.reopens[right[self.merged[:-1] < right]] = True

    def merges_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """The rank of each pair's merge; `size` if the pair doesn't merge."""
        keys = left * self.base + right
        found = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[found] == keys, self.merged[found], self.size)

    def replay(self, words: list[bytes]) -> Runs:
        """The token ids of each word; words aren't empty."""
        sizes = np.array([len(word) for word in words])
        borders = np.concatenate(([0], np.cumsum(sizes + 1)))
        tokens = np.full(borders[-1] + 1, self.border)
        inside = np.ones(len(tokens), bool)
        inside[borders] = False
        tokens[inside] = self.byte_ids[np.frombuffer(b"".join(words), "u1")]
        before, after = np.arange(len(tokens)) - 1, np.arange(len(tokens)) + 1
        merge_at = np.full(len(tokens), self.size)
        places: list[list[np.ndarray]] = [[] for _ in range(self.block_of[self.size])]

        def index(at: np.ndarray) -> int:
            """Lists these places under the merges of their pairs, and returns the first block that got any."""
            merge_at[at] = merges = self.merges_of(tokens[at], tokens[after[at]])
            at, blocks = at[merges < self.size], self.block_of[merges[merges < self.size]]
            order = np.argsort(blocks, kind="stable")
            found, starts = np.unique(blocks[order], return_index=True)
            for block, part in zip(found.tolist(), np.split(at[order], starts[1:])):
                places[block].append(part)
            return int(found.min(initial=len(places)))

        block = index(np.arange(len(tokens) - 1))
        while block < len(places):
            if not places[block]:
                block += 1
                continue
            todo, places[block] = np.sort(np.concatenate(places[block])), []
            # A pair that has changed since is listed again.
            todo = todo[(np.diff(todo, prepend=-1) > 0) & (self.block_of[merge_at[todo]] == block)]
            if not len(todo):
                continue
            i = todo[lowest_of_word(merge_at[todo], np.searchsorted(borders, todo))]
            i = without_overlaps(i, after[i])
            if self.reopens[merge_at[i]].any():
                i = i[self.until_reopened(merge_at[i], tokens, i, before[i], after[i], after[after[i]], borders)]
            j = after[i]
            k = after[j]
            tokens[i], tokens[j] = merge_at[i], self.empty
            merge_at[i] = merge_at[j] = self.size
            after[i], before[k] = k, i
            block = min(block, index(np.concatenate((before[i], i, todo[merge_at[todo] < self.size]))))

        kept = tokens < self.border
        return Runs(tokens[kept].astype("<u4"), np.add.reduceat(kept, borders[:-1], dtype=int))

    def until_reopened(self, merge: np.ndarray, tokens: np.ndarray, i: np.ndarray, h: np.ndarray, j: np.ndarray,
                       k: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Which pairs (i, j) between h and k merge before a new pair of a lower rank comes up in their word."""
        left = np.where(h == np.append(-1, j[:-1]), merge, tokens[h])
        lower = np.minimum(self.merges_of(left, merge), self.merges_of(merge, tokens[k])) < merge
        earlier, word = np.cumsum(lower) - lower, np.searchsorted(borders, i)
        return earlier == earlier[np.searchsorted(word, word)]


def lowest_of_word(merges: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which merges are the lowest of their word; `words` ascend."""
    starts = np.flatnonzero(np.diff(words, prepend=-1))
    return merges == np.repeat(np.minimum.reduceat(merges, starts), np.diff(starts, append=len(words)))


def without_overlaps(places: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """The places of pairs, from left to right, whose first token isn't the second of a pair taken before."""
    overlaps = seconds[:-1] == places[1:]
    if not overlaps.any():
        return places
    number = np.arange(len(places))
    first = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, number))
    return places[(number - first) % 2 == 0]


@lru_cache(maxsize=2)
def merge_table(content: bytes) -> MergeTable:
    """The table of a rank file's content, made once in each worker process."""
    return MergeTable(read_ranks(content))


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class ByteBpe:
    """Encodes texts by a rank file's content and a split pattern, and decodes ids.

    Each distinct piece of the split is encoded once and remembered, up to a
    bounded number.
    """

    def __init__(self, ranks: bytes, pattern: str):
        self.table = merge_table(ranks)
        self.pieces = regex.compile(pattern)
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.known = Runs(np.zeros(0, "<u4"), np.zeros(0, int))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text; null counts as empty."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        seen = len(self.numbers)
        split = [np.fromiter(map(self.numbers.__getitem__, self.pieces.findall(text or "")), int) for text in texts]
        new = islice(self.numbers, seen, None)
        while words := [piece.encode() for piece in islice(new, WORDS_AT_ONCE)]:
            self.known += self.table.replay(words)
        return [self.known.take(numbers).tobytes() for numbers in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return self.table.tokens.take(np.frombuffer(ids, "<u4")).tobytes()


def in_parts(texts: pa.Array) -> Iterator[list[str | None]]:
    """Lists of texts with about CHARACTERS_AT_ONCE characters, to encode many new words together in little memory."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= CHARACTERS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def bpe_encoded(ranks: bytes, pattern: str) -> Callable[[str], Column]:
    """A column function: text to struct(ids, decoded_sha256).

    `ids` are packed as little-endian 32-bit numbers; the digest is that of the
    bytes decoded from them, to compare with the text's. `ranks` is the content
    of a rank file. Null and empty texts have no ids.
    """
    @F.arrow_udf("ids binary, decoded_sha256 string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(ranks, pattern)
        for part in (part for texts in batches for part in in_parts(texts)):
            packed = bpe.encode(part)
            digests = [hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in packed]
            yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(digests, pa.string())],
                                             ["ids", "decoded_sha256"])

    return encode


def bpe_text(ranks: bytes) -> Callable[[str], Column]:
    """A column function: packed token ids to the bytes they stand for; null stays null."""
    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(ranks, "")
        for packed in batches:
            yield pa.array([None if ids.as_py() is None else bpe.decode(ids.as_py()) for ids in packed], pa.binary())

    return decode
