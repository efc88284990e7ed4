"""Text columns inside Arrow functions, and tables written for reuse."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from codecensus.session import scratch_path

# Runs of digits, ASCII letters and anything beyond ASCII, over lower-cased UTF-8 bytes.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def utf8_values(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text gives no bytes."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return (value.as_py() or b"" for value in column.cast(kind))


def words(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased."""
    return WORD.findall(text.lower())


def hash_words(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def written(rows: DataFrame, name: str) -> DataFrame:
    """`rows` as a table in the session's shared folder.

    Later steps read the files, so they neither repeat the work nor depend on
    an executor that may be lost.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
