import pytest

from ledgerflow.sources import tables
from tests.support import at

DAY = 86_400


def test_the_few_rows_of_a_batch_are_written_without_python(spark, monkeypatch, scratch):
    """A stream of small batches spends much of its time on such writes."""
    written = []
    few_rows = tables.few_rows

    def kept(*args):
        written.append(few_rows(*args))
        return written[-1]

    monkeypatch.setattr(tables, "few_rows", kept)
    tables.commit(spark.range(3), f"{scratch}/table", "a/0")
    figures = tables.few_rows(spark, [("a", 2**62 + 1, None), (None, -1, 7)], "stream STRING, batch_id BIGINT, records BIGINT")
    assert [tuple(r) for r in figures.collect()] == [("a", 2**62 + 1, None), (None, -1, 7)]
    assert len(written) == 2 and all("ExistingRDD" not in rows._jdf.queryExecution().toString() for rows in written)
    assert tables.committed(spark, f"{scratch}/table")[0][:2] == (1, "a/0")
