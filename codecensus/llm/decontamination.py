"""Finding benchmark passages in documents by winnowing.

Of every few consecutive word k-grams, winnowing keeps the one with the smallest
hash. Both sides choose alike, so any shared passage of `window` words has a kept
k-gram in common. Kept k-grams are joined, and each match is extended word by
word to tell which document words lie in a shared passage.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codecensus.llm.text import hash_words, utf8_values, words, written

GRAM_WORDS = 5
FILTER_BITS = 24
MATCH = "struct<gram:bigint,start:int,size:int,whole:int,shared:string,before:array<string>,after:array<string>>"
MATCH_TYPE = pa.struct([("gram", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("whole", pa.int32()),
                        ("shared", pa.binary()), ("before", pa.list_(pa.binary())), ("after", pa.list_(pa.binary()))])


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` word hashes."""
    out = np.full(max(len(hashes) - size + 1, 0), size, np.uint64)
    for place in range(size):
        out = (out ^ hashes[place:place + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def winnowed(grams: np.ndarray, span: int) -> np.ndarray:
    """The places whose hash is the smallest of some `span` consecutive ones; ties all stay."""
    if len(grams) < span:
        return np.zeros(0, np.int64)
    n = len(grams) - span + 1
    least = np.minimum.reduce([grams[i:i + n] for i in range(span)])
    kept = np.zeros(len(grams), bool)
    for i in range(span):
        kept[i:i + n] |= grams[i:i + n] == least
    return np.flatnonzero(kept)


def matches(tokens: list[bytes], plans: list[tuple[int, int]], window: int, wanted: np.ndarray | None) -> list[dict]:
    """The kept grams of a text, each with the words around it that a window can reach.

    `plans` lists (gram size, window size). With `wanted`, a bit set of hashes,
    only grams whose hash may be in it are returned.
    """
    hashes, out = hash_words(tokens), []
    for size, whole in plans:
        grams = gram_hashes(hashes, size)
        places = winnowed(grams, whole - size + 1)
        if wanted is not None:
            top = grams[places] >> np.uint64(64 - FILTER_BITS)
            places = places[wanted[top >> np.uint64(6)] >> (top & np.uint64(63)) & np.uint64(1) == 1]
        reach = whole - size
        out += [{"gram": int(grams[p].astype(np.int64)), "start": p, "size": size, "whole": whole,
                 "shared": b" ".join(tokens[p:p + size]), "before": tokens[max(0, p - reach):p][::-1],
                 "after": tokens[p + size:p + size + reach]} for p in places.tolist()]
    return out


def plan(n_words: int, window: int) -> tuple[int, int]:
    """(gram size, window size) for an item: a shorter item is one window and one gram."""
    return (min(GRAM_WORDS, window), window) if n_words >= window else (n_words, n_words)


def common_prefix(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    start = F.struct(F.lit(0).alias("n"), F.lit(True).alias("open"))
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.aggregate(same, start, lambda s, e: F.struct((s.n + (s.open & e).cast("int")).alias("n"),
                                                          (s.open & e).alias("open")), lambda s: s.n)


def item_matches(items: DataFrame, text: str, item: str, window: int) -> DataFrame:
    """The kept grams of all benchmark items, as a table."""
    @F.arrow_udf(f"array<{MATCH}>")
    def kept(texts: pa.Array) -> pa.Array:
        tokens = [words(t) for t in utf8_values(texts)]
        return pa.array([matches(t, [plan(len(t), window)] if t else [], window, None) for t in tokens],
                        pa.list_(MATCH_TYPE)).cast(pa.list_(texts_as_strings(MATCH_TYPE)))

    return written(items.select(F.col(item).alias("item"), F.inline(kept(text))), "items")


def texts_as_strings(kind: pa.StructType) -> pa.StructType:
    text = {pa.binary(): pa.string(), pa.list_(pa.binary()): pa.list_(pa.string())}
    return pa.struct([(field.name, text.get(field.type, field.type)) for field in kind])


def hash_filter(kept: DataFrame) -> np.ndarray:
    """A bit set of the grams' leading hash bits: always 2 MB, whatever the number of items."""
    top = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    rows = (kept.groupBy(F.shiftright(top, 6).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - FILTER_BITS}) & 63 as int))"))
                 .alias("bits")).toArrow())
    wanted = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    wanted[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return wanted.view(np.uint64)


def gram_finder(plans: list[tuple[int, int]], window: int, wanted: np.ndarray) -> Callable[[str], Column]:
    @F.arrow_udf(f"struct<n_words:bigint,found:array<{MATCH}>>")
    def find(texts: pa.Array) -> pa.Array:
        counts, found = [], []
        for text in utf8_values(texts):
            tokens = words(text)
            counts.append(len(tokens))
            found.append(matches(tokens, plans, window, wanted))
        found = pa.array(found, pa.list_(MATCH_TYPE)).cast(pa.list_(texts_as_strings(MATCH_TYPE)))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), found], ["n_words", "found"])

    return find


def benchmark_overlap(docs: DataFrame, items: DataFrame, carry: dict[str, Column], text: str = "text",
                      item_text: str = "text", item: str = "item_id", window: int = 10) -> DataFrame:
    """For each row of `docs`: the `carry` columns, n_words, n_hit and items.

    `n_hit` counts the words inside any passage of `window` consecutive words
    that an item has too; an item with fewer words is a passage as a whole.
    `items` are the ids, as sorted strings, of the items with such a passage.
    Texts without words, null ones too, have no hit. Rows are kept apart even if
    they are equal. Words of an item whose id is null count, but it isn't listed.
    """
    kept = item_matches(items, item_text, item, window)
    plans = sorted((r["size"], r["whole"]) for r in kept.select("size", "whole").distinct().collect())
    find = gram_finder(plans, window, hash_filter(kept))
    rows = written(docs.select(*(c.alias(name) for name, c in carry.items()), find(text).alias("text"))
                   .select(*carry, "text.*").withColumn("row", F.monotonically_increasing_id()), "grams")

    a, b = rows.select("row", F.inline("found")).alias("a"), kept.alias("b")
    same = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("gram", "whole", "shared")]
    before, after = (common_prefix(F.col(f"a.{side}"), F.col(f"b.{side}")) for side in ("before", "after"))
    shared = (a.join(b, same).select("row", "item", "a.whole", (F.col("a.start") - before).alias("low"),
                                     (F.col("a.start") + F.col("a.size") + after).alias("high"))
              .where("high - low >= whole"))
    shared = written(shared.select("row", "item", "low", "high").distinct(), "passages")

    earlier = Window.partitionBy("row").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("low"), F.coalesce(F.max("high").over(earlier), F.lit(0)))
    hits = (shared.groupBy("row", "low").agg(F.max("high").alias("high"))
            .withColumn("new", F.greatest(F.col("high") - covered, F.lit(0)))
            .groupBy("row").agg(F.sum("new").alias("n_hit")))
    found = shared.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    return (rows.drop("found").join(hits, "row", "left").join(found, "row", "left")
            .select(*carry, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_benchmark(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """`docs` without the rows that share a passage with an item.

    Rows are found again by their text's digest, so null and repeated keys do no harm.
    """
    digest = F.sha2(text, 256)
    found = benchmark_overlap(docs, items, {"digest": digest}, text, **options)
    tainted = written(found.where("n_hit > 0").select("digest").distinct(), "tainted")
    # The number of rows to drop grows with the input, so they are never broadcast.
    return docs.join(tainted.hint("merge"), digest == tainted["digest"], "left_anti")
