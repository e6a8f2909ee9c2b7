"""Small tables with odd rows that several operators are tried on."""

import re

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, place string, word string"
BASE = " ".join(f"w{i}" for i in range(60))
#: Nulls, empty and repeated rows, ties, a very long text, and columns named like the operators' own.
ODD_DOCUMENTS = [
    (1, BASE, "en", "a", 5, "x", "y", None),
    (2, BASE.replace("w30 ", "changed "), "en", "a", None, None, None, None),
    (3, BASE.upper(), None, None, 5, "x", "y", "z"),
    (4, None, None, "b", 5, "x", "y", "z"),
    (5, "", "en", "b", 0, "x", "y", "z"),
    (6, " \n\t\n", "en", None, 5, "x", "y", "z"),
    (7, "one", "de", "b", 5, "x", "y", "z"),
    (7, "one", "de", "b", 5, "x", "y", "z"),
    (7, "two", "de", "b", 5, "x", "y", "z"),
    (None, BASE + "\nsomething else", "de", "c", 5, "x", "y", "z"),
    (None, "é" + BASE, "de", "c", 5, "x", "y", "z"),
    (8, " ".join(f"long{i % 50_000}" for i in range(120_000)), "en", "c", 5, "x", "y", "z"),
    (9, "la " * 40 + "ti ta ti ta ti ta ti ta ti ta ti ta ti", "fr", "c", 5, "x", "y", "z"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(ODD_DOCUMENTS, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def words_of():
    return lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
