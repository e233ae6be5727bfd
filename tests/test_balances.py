import math

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ledgerflow.operators.keyed_scan import HOUR_US, Measure, keyed_prefix, with_cells
from ledgerflow.plans import transactions as tx
from tests.support import at, landed


def good(spark, rows):
    return tx.good_transactions(landed(spark, "bank_transactions", rows))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "x", "y"]),
                          st.integers(0, 20_000), st.integers(-50, 50)), min_size=1, max_size=60),
       st.sampled_from([2, 5, 2_000_000]))
def test_two_level_scan_equals_one_window(spark, rows, cell_rows):
    # Made-up events: narrow buckets and small cell budgets make keys span
    # many cells, and hot keys get split further.
    data = [(k, i, at(s), a) for i, (k, s, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "key string, id long, ts timestamp, amount long")
    opts = dict(bucket_width_us=1_000_000_000, cell_rows=cell_rows)
    out = keyed_prefix(df.withColumn("_v", F.col("amount")).withColumn("_one", F.lit(1)), "key", ["ts", "id"],
                       "ts", [Measure("total", "sum", "_v"), Measure("n", "count", "_one"),
                              Measure("prev", "last", "id")], **opts)
    got = {r.id: (r.total, r.n, r.prev) for r in out.collect()}
    pdf = pd.DataFrame(data, columns=["key", "id", "ts", "amount"]).sort_values(["key", "ts", "id"])
    pdf["total"] = pdf.groupby("key")["amount"].cumsum()
    pdf["n"] = pdf.groupby("key").cumcount() + 1
    assert got == {r.id: (r.total, r.n, r.id) for r in pdf.itertuples()}
    before = keyed_prefix(df, "key", ["ts", "id"], "ts", [Measure("prev", "last", "id")], inclusive=False, **opts)
    prev = {r.id: r.prev for r in before.collect()}
    pdf["prev"] = pdf.groupby("key")["id"].shift(1)
    assert prev == {r.id: (None if math.isnan(r.prev) else int(r.prev)) for r in pdf.itertuples()}
    after = keyed_prefix(df, "key", ["ts", "id"], "ts", [Measure("nxt", "last", "id")],
                         inclusive=False, descending=True, **opts)
    nxt = {r.id: r.nxt for r in after.collect()}
    pdf["nxt"] = pdf.groupby("key")["id"].shift(-1)
    assert nxt == {r.id: (None if math.isnan(r.nxt) else int(r.nxt)) for r in pdf.itertuples()}


def test_crowded_hours_are_cut_wherever_their_rows_lie(spark):
    # Made-up feeds: a burst one month after a single old row, a thousand rows with
    # one timestamp, and more busy keys than fit a short list.
    burst = [("burst", 0, at(0), 1)] + [("burst", i, at(2_592_000 + i / 1000), 1) for i in range(1, 3000)]
    tied = [("tied", 10_000 + i, at(50), 1) for i in range(3000)]
    many = [(f"busy {k}", 100_000 + 10 * k + i, at(i), 1) for k in range(1500) for i in range(10)]
    df = spark.createDataFrame(burst + tied + many, "key string, id long, ts timestamp, amount long")
    for budget, keys in ((100, "key in ('burst', 'tied')"), (2, "key like 'busy%'")):
        for broadcast_cuts in (0, 100_000):
            cells = with_cells(df.where(keys), ["key"], ["ts", "id"], "ts", HOUR_US, budget, broadcast_cuts)
            sizes = cells.groupBy("key", "_bucket", "_part").count().toPandas()
            assert sizes["count"].max() <= 10 * budget
            assert sizes["count"].mean() <= 2 * budget
    out = keyed_prefix(df, "key", ["ts", "id"], "ts", [Measure("n", "sum", "amount")], cell_rows=100)
    got = {r.id: r.n for r in out.collect()}
    assert got == ({i: i + 1 for i in range(3000)} | {10_000 + i: i + 1 for i in range(3000)}
                   | {100_000 + i: i % 10 + 1 for i in range(15_000)})
