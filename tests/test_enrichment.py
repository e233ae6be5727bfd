import pytest

from ledgerflow.operators.changelog import current_table
from ledgerflow.plans import enrichment
from ledgerflow.sources import tables as stored
from tests.support import assert_same_rows, at, duck, landed

# Made-up users and purchases for this test. Mira buys before and after a change of
# her info; Tobin's account is closed before he buys and opened again later; Ansel
# is never a user; Petra buys first and signs up afterwards.
MIRA, MIRA_MOVED = "First=Mira,Phone=555-0101", "First=Mira,Phone=555-0199"
TOBIN, PETRA = "First=Tobin,Bio=plays the viola", "First=Petra"

SCRIPT = [
    ("user", 1, "mira", MIRA), ("user", 2, "tobin", TOBIN), ("purchase", 3, "petra", "Garden hose (1)"),
    ("user", 4, "tobin", None), ("purchase", 5, "mira", "Desk lamp (2)"), ("purchase", 6, "tobin", "Viola strings (4)"),
    ("user", 7, "mira", MIRA_MOVED), ("purchase", 8, "ansel", "Tea towels (6)"), ("user", 9, "petra", PETRA),
    ("purchase", 10, "mira", "Moving boxes (20)"), ("user", 11, "tobin", TOBIN), ("purchase", 12, "petra", "Watering can (1)"),
    ("user", 13, "petra", None),
]


def tables(spark, script):
    changes = landed(spark, "user_changes", [(s, at(s), k, v) for side, s, k, v in script if side == "user"])
    purchases = landed(spark, "user_purchases",
                       [(s, at(s), k, v) for side, s, k, v in script if side == "purchase"])
    return enrichment.distinct_purchases(purchases), changes


def test_purchases_see_the_users_of_their_time(spark):
    purchases, changes = tables(spark, SCRIPT)
    rows = enrichment.enrich_asof(purchases, changes).collect()
    assert {r.purchase_id: r.value for r in rows} == {
        3: "Purchase=Garden hose (1),UserInfo=null",
        5: f"Purchase=Desk lamp (2),UserInfo=[{MIRA}]",
        6: "Purchase=Viola strings (4),UserInfo=null",
        8: "Purchase=Tea towels (6),UserInfo=null",
        10: f"Purchase=Moving boxes (20),UserInfo=[{MIRA_MOVED}]",
        12: f"Purchase=Watering can (1),UserInfo=[{PETRA}]",
    }
    assert {r.purchase_id: r.reason for r in rows} == {3: "never", 5: None, 6: "deleted", 8: "never", 10: None, 12: None}


def test_a_snapshot_gives_all_purchases_the_users_of_today(spark):
    purchases, changes = tables(spark, SCRIPT)
    rows = {r.purchase_id: r for r in enrichment.enrich_snapshot(purchases, current_table(changes)).collect()}
    assert {i for i, r in rows.items() if r.matched} == {5, 6, 10}
    assert rows[5].value == f"Purchase=Desk lamp (2),UserInfo=[{MIRA_MOVED}]"


@pytest.mark.parametrize("script,expected", [
    # re-created after a delete: matches the new value
    ([("user", 1, "a", "x"), ("user", 2, "a", None), ("user", 3, "a", "y"), ("purchase", 4, "a", "p")],
     {4: "Purchase=p,UserInfo=[y]"}),
    # key in another case: no match
    ([("user", 1, "A", "x"), ("purchase", 2, "a", "p")], {2: "Purchase=p,UserInfo=null"}),
    # empty info is a user
    ([("user", 1, "a", ""), ("purchase", 2, "a", "p")], {2: "Purchase=p,UserInfo=[]"}),
    # purchases with a null key or value give no row
    ([("user", 1, "a", "x"), ("purchase", 2, None, "p"), ("purchase", 3, "a", None)], {}),
    # a change at the same instant as a purchase applies first
    ([("user", 1, "a", "x"), ("purchase", 5, "a", "p"), ("user", 9, "a", "y")], None),
])
def test_edge_cases(spark, script, expected):
    if expected is None:
        changes = landed(spark, "user_changes", [(1, at(1), "a", "x"), (9, at(5), "a", "y")])
        purchases = enrichment.distinct_purchases(landed(spark, "user_purchases", [(5, at(5), "a", "p")]))
        expected = {5: "Purchase=p,UserInfo=[y]"}
    else:
        purchases, changes = tables(spark, script)
    got = {r.purchase_id: r.value for r in enrichment.enrich_asof(purchases, changes).collect()}
    assert got == expected


def test_inner_join_is_the_matched_part_of_the_left_join(spark, odd_dir):
    left = enrichment.enrich_asof_left(spark, odd_dir).toPandas()
    inner = enrichment.enrich_asof_inner(spark, odd_dir).toPandas()
    matched = left[~left["value"].str.endswith(",UserInfo=null")]
    assert_same_rows(inner, matched)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    base = enrichment.enrich_asof_left(spark, odd_dir).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = enrichment.enrich_asof_left(spark, odd_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(other, base)


def test_queries_match_reference_sql(spark, odd_dir):
    for name in ["enrich_asof_left", "enrich_asof_inner", "enrich_job", "enrich_misses", "enrich_snapshot_left",
                 "enrich_snapshot_inner", "enrich_repaired", "enrich_observed", "purchase_counts_per_user",
                 "purchase_item_counts", "purchase_balance_asof", "purchase_context_asof",
                 "transactions_enriched_asof"]:
        got = getattr(enrichment, name)(spark, odd_dir).toPandas()
        assert_same_rows(got, duck(odd_dir, getattr(enrichment, name.upper() + "_SQL")))


def test_job_rerun_after_failure_between_writes(spark, scratch, monkeypatch):
    purchases, changes = tables(spark, SCRIPT)
    from pyspark.sql import DataFrameWriter
    real = DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        if "/inner_join/" in path:
            raise RuntimeError("simulated failure between the two writes")
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(RuntimeError):
        enrichment.run_enrich_job(spark, purchases, changes, scratch)
    monkeypatch.setattr(DataFrameWriter, "parquet", real)
    enrichment.run_enrich_job(spark, purchases, changes, scratch)
    enrichment.run_enrich_job(spark, purchases, changes, scratch)
    left = stored.read_current(spark, f"{scratch}/left_join").collect()
    inner = stored.read_current(spark, f"{scratch}/inner_join").collect()
    assert sorted(r.purchase_id for r in left) == [3, 5, 6, 8, 10, 12]
    assert sorted(r.purchase_id for r in inner) == [5, 10, 12]
