"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

To find close fingerprints without comparing all of them, each is embedded as
the bit counts of its 32 two-bit segments. The Manhattan distance between two
such count vectors never exceeds the number of differing bits. If it is at most
`d`, then of `d + 2` groups of segments at least two have equal counts in both
vectors. These equal parts are the cells of a grid in which candidates meet;
the Manhattan distance is tested next, and then the bits themselves.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codecensus.llm.components import connected_components
from codecensus.llm.text import utf8_values, written

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    Words are what ASCII white space separates, A-Z lower-cased. A bit is set if
    more than half of all shingles, repeats included, have it set in their hash.
    A text of fewer words is one shingle; one without words gives 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle_words, len(tokens)) - 1
    starts, ends = starts[:len(tokens) - last], ends[last:]
    ones = np.zeros(64, np.int64)
    for block in range(0, len(ends), BLOCK):
        spans = zip(starts[block:block + BLOCK].tolist(), ends[block:block + BLOCK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def fingerprint_of(text: str, shingle_words: int) -> Column:
    """The fingerprint of a text column."""
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in utf8_values(texts)], pa.int64())

    return fingerprints(text)


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def cell_masks(max_distance: int) -> list[int]:
    """One mask for each two of the `max_distance + 2` groups of segments."""
    groups = np.array_split(np.arange(SEGMENTS), max_distance + 2)
    bits = [sum(3 << (2 * int(s)) for s in group) for group in groups]
    return [signed(a | b) for a, b in combinations(bits, 2)]


def segment_counts(bits: str) -> Column:
    """Every two-bit segment's bit count, written as 00, 01 or 11.

    So written, the number of differing bits of two vectors is their Manhattan distance.
    """
    x, half = F.col(bits), F.shiftrightunsigned(bits, 1)
    low = F.lit(LOW_BITS)
    return x.bitwiseOR(half).bitwiseAND(low).bitwiseOR(F.shiftleft(x.bitwiseAND(half).bitwiseAND(low), 1))


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): the nodes of all pairs of fingerprints that differ in at most `max_distance` bits.

    `prints` has distinct fingerprints in `bits` and an ordered `node` each. A
    pair comes out once, from the first cell that it shares. The join sorts both
    sides by cell, so that adaptive execution can split a crowded one.
    """
    if not 0 <= max_distance <= SEGMENTS - 2:
        raise ValueError(f"max_distance must be between 0 and {SEGMENTS - 2}")
    masks = cell_masks(max_distance)
    cells = F.array(*(F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
                      for i, m in enumerate(masks)))
    placed = (prints.select("node", "bits", segment_counts("bits").alias("counts"))
              .select("node", "bits", "counts", F.inline(cells)))
    a, b = placed.alias("a"), placed.alias("b")
    unlike = F.col("a.counts").bitwiseXOR(F.col("b.counts"))
    first = F.coalesce(*(F.when(unlike.bitwiseAND(F.lit(m)) == 0, i) for i, m in enumerate(masks)))
    return a.hint("merge").join(b, (
        (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.node") < F.col("b.node"))
        & (F.bit_count(unlike) <= max_distance)
        & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_distance)
        & (first == F.col("a.grid"))
    )).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """(key, fingerprint, component): each row's fingerprint and the smallest key of its group.

    Texts are linked if their fingerprints differ in at most `max_distance`
    bits, and groups are all that links reach. Equal fingerprints are merged
    before any comparison, so copies cost nothing more. Keys must be whole
    numbers. Null and empty texts have fingerprint 0 and are linked like others;
    rows with a null key are left out, and repeated rows come out repeatedly.
    """
    rows = written(docs.where(F.col(key).isNotNull())
                   .select(F.col(key).cast("bigint").alias("key"), fingerprint_of(text, shingle_words).alias("bits")),
                   "fingerprints")
    prints = rows.groupBy("bits").agg(F.min("key").alias("node"))
    groups = connected_components(close_pairs(prints, max_distance))
    named = (prints.join(groups, "node", "left")
             .select("bits", F.coalesce("component", "node").alias("component")))
    return rows.join(named, "bits").select(F.col("key").alias(key), F.col("bits").alias("fingerprint"), "component")


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 4,
                            max_distance: int = 4) -> DataFrame:
    """`docs` with only the row of the smallest key of each group of near-duplicates.

    Of rows that share a key, one stays. Rows with a null key cannot be told
    apart from others by key: they take no part and stay.
    """
    found = written(near_duplicates(docs, text, key, shingle_words, max_distance).select(key, "component"), "groups")
    # The number of rows to drop grows with the input, so they are never broadcast.
    kept = docs.join(found.where(F.col(key) != F.col("component")).select(key).hint("merge"), key, "left_anti")
    repeated = found.groupBy(key).count().where("count > 1").select(key)
    if not repeated.isEmpty():
        once = kept.join(repeated, key, "left_anti")
        kept = once.unionByName(kept.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.select(*docs.columns)
