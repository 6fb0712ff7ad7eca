"""Fixtures of the training-data operators' tests."""

from __future__ import annotations

import pytest

#: Documents with nulls, empty and odd texts, ties and repeated rows, all made up for these tests.
ODD_TEXTS = [None, "", " \n\t ", "word", "word", "...!?", "Ünïcödé Wörter", "a" * 5000, "\x00 zero \x00", "x\ny\n\nz"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd documents; the columns ``text_length`` and ``score`` are extra, with names operators may use."""
    rows = [(i, t, None if i % 3 else "en", None, None, i, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, text_length long, score string")


@pytest.fixture(scope="session")
def write_tables(tmp_path_factory):
    """Write DataFrames as the tables of a new folder and return its path."""

    def write(**tables) -> str:
        folder = tmp_path_factory.mktemp("tables")
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return str(folder)

    return write
