import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import text
from tests.support import at


def split_one(spark, value):
    return spark.createDataFrame([(value,)], "v string").select(text.tokens(F.col("v")).alias("t")).first().t


@pytest.mark.parametrize("line,tokens", [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("A,b\nc d", ["a,b\nc", "d"]),
    ("x\ty z", ["x\ty z"]),
    ("ΣΟΦΟΣ Σ", ["σοφος", "σ"]),
    ("İSTANBUL", ["i̇stanbul"]),
])
def test_single_space_split(spark, line, tokens):
    assert split_one(spark, line) == tokens
