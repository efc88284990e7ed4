"""Rows that every text operator must bear."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, score string, label string, found string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts: null, empty, blank, repeated, very long and non-ASCII ones, with columns of clashing names."""
    texts = [None, "", " \n\t ", "!!! ???", "one", "one", "Ünïcode wörds — “quoted”   ▁ 漢字 🙂\U0001F600",
             "the same words again " * 3, "the same words again " * 3, "word\x00with\x1cseparators and\u0085lines",
             "abcdefghij " * 60_000, "x" * 300_000, "a" + " " * 5000 + "b", "'s 's'll don't 12345 67", "The END\r\n\r\n  of"]
    rows = [(i, text, None, "s", "l", "f") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None)], DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
