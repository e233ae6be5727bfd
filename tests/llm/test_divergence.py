import random

import duckdb
import pytest

from ledgerflow.llm import divergence
from tests.llm.conftest import WORDS

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


@pytest.fixture(scope="module")
def many():
    """Made-up documents of three languages, one of which has no term often enough."""
    rng, rows = random.Random(4), []
    for i in range(400):
        lang, source = rng.choice(["en", "en", "de", None]), rng.choice([None, "", "s1", "s2", "s3", "é"])
        words = rng.choices(WORDS[:12] if lang == "en" else WORDS[8:], k=rng.randrange(30))
        rows.append((i, rng.choice([" ", "-", "1"]).join(words).title() + rng.choice(["", " É", "\x00x"]), lang, source, "extra", 1))
    rows += [(900 + i, None if i else "rare", "xx", f"s{i}", None, None) for i in range(3)] + rows[:5]
    return rows


@pytest.mark.parametrize("cells", [(64, 20_000), (2, 5)])
def test_equals_sql(spark, many, cells):
    got = divergence.source_differences(spark.createDataFrame(many, SCHEMA).repartition(3), sources_in_cell=cells[0], terms_in_cell=cells[1])
    documents = spark.createDataFrame(many, SCHEMA).toPandas()
    want = duckdb.connect().register("documents", documents).execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert {(r[0], r[2]) for r in want} >= {("en", "pair"), ("en", "term"), ("xx", "pair")}


def test_nothing_from_an_empty_table(spark):
    assert divergence.source_differences(spark.createDataFrame([], SCHEMA)).count() == 0
