"""Helpers for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of texts; ids count from 0 unless given."""

    def make(*texts, **columns):
        rows = [
            (i, text, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i], 0)
            for i, text in enumerate(texts)
        ]
        if "doc_id" in columns:
            rows = [(doc_id, *row[1:]) for doc_id, row in zip(columns["doc_id"], rows, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Nulls in every column, empty and long texts, ties and repeated rows,
    and columns named like those the operators add. The texts are made up."""
    from pyspark.sql import functions as F

    long = " ".join(f"word{i % 700}" for i in range(30_000))
    made = documents(
        None, "", "   \n ", "one two", "one two", "One  two\n", long, long, "ein Satz über Käse " * 9, None,
        doc_id=[0, 1, 2, 3, 3, 4, 5, 6, 7, None],
        lang=["en", None, "en", "en", "en", None, "en", "en", "de", None],
        source=["a", "b", None, "a", "a", "b", "a", "b", None, None],
    )
    extra = {name: F.lit(1) for name in ("row", "key", "kept", "n_words", "name", "level", "slot", "stream", "score", "id", "start")}
    return made.withColumns(extra)
