import random

import pytest

# Made-up documents: filler words, with odd rows (null, empty, blank, repeated texts, a very long one).
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "vun", "sel") for b in ("na", "rit", "do", "mex", "pul")]


def filler(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="session")
def rows():
    texts = {i: filler(i, 20 + i) for i in range(1, 60)}
    texts |= {60: None, 61: "", 62: " \n\t ", 63: texts[5], 64: texts[5] + " more", 65: filler(99, 9000), 66: "x", 67: texts[40].replace("kana", "KANA")}
    return texts


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents with extra columns whose names operators might use themselves."""
    table = [(i, t, None if i % 7 == 0 else f"s{i % 3}", i, "extra", True) for i, t in rows.items()]
    return spark.createDataFrame(table, "doc_id long, text string, source string, row long, word string, train boolean").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")
