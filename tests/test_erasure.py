import glob

from ledgerflow.plans import erasure
from ledgerflow.plans.enrichment import ENRICH_JOB_SQL
from ledgerflow.sources import tables
from ledgerflow.sources.landed import read_landed
from tests.support import assert_same_rows, at, duck, landed


def test_erasure_equals_sql(spark, odd_dir):
    got = erasure.enrich_erasure(spark, odd_dir).toPandas()
    assert_same_rows(got, duck(odd_dir, erasure.ENRICH_ERASURE_SQL))
    whole = duck(odd_dir, ENRICH_JOB_SQL)
    left = got[~got["erased"]].drop(columns="erased")
    assert_same_rows(left, whole[whole["purchase_id"].isin(left["purchase_id"])].drop(columns="matched"))


def test_no_stored_file_holds_erased_info_and_a_rerun_changes_nothing(spark, scratch):
    changes = landed(spark, "user_changes", [(1, at(1), "ann", "secret"), (2, at(5), "ann", None), (3, at(6), "ann", "new"), (4, at(1), "bob", "B")])
    purchases = landed(spark, "user_purchases", [(1, at(2), "ann", "p"), (2, at(5), "ann", "q"), (3, at(7), "ann", "r"), (4, at(7), "bob", "s")])
    want = {(1, "Purchase=p,UserInfo=null", True), (2, "Purchase=q,UserInfo=null", False), (3, "Purchase=r,UserInfo=[new]", False), (4, "Purchase=s,UserInfo=[B]", False)}
    for _ in range(2):
        rows = erasure.run_enrich_erasure(spark, purchases, changes, scratch).collect()
        assert {(r.purchase_id, r.value, r.erased) for r in rows} == want
        assert {r.purchase_id for r in tables.read_current(spark, f"{scratch}/inner_join").collect()} == {3, 4}
    files = glob.glob(f"{scratch}/**/*.parquet", recursive=True)
    assert files
    stored = spark.read.option("mergeSchema", "true").parquet(*[f for f in files if "/data/" in f])
    assert stored.where("value LIKE '%secret%'").count() == 0
