from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators.changelog import current_table
from ledgerflow.plans import users
from tests.support import assert_same_rows, at, duck, landed

changes_strategy = st.lists(
    st.tuples(st.sampled_from(["ann", "Ann", "bob", "ann "]), st.integers(0, 50),
              st.one_of(st.none(), st.sampled_from(["", "First=A", "First=B"]))),
    min_size=1, max_size=40)


def model(rows):
    """A dictionary replay of a changelog in arrival order (ts, change_id)."""
    table = {}
    for cid, (key, t, value) in sorted(enumerate(rows), key=lambda x: (x[1][1], x[0])):
        if value is None:
            table.pop(key, None)
        else:
            table[key] = (value, cid)
    return table


@settings(max_examples=20, deadline=None)
@given(changes_strategy)
def test_current_table_replays_the_log(spark, rows):
    df = landed(spark, "user_changes", [(i, at(t), k, v) for i, (k, t, v) in enumerate(rows)])
    got = {r.key: (r.info, r.change_id) for r in current_table(df).collect()}
    assert got == model(rows)


@settings(max_examples=10, deadline=None)
@given(changes_strategy, st.integers(0, 50))
def test_merge_of_a_later_batch_equals_the_whole_log(spark, rows, cut):
    df = landed(spark, "user_changes", [(i, at(t), k, v) for i, (k, t, v) in enumerate(rows)])
    stored = current_table(df.where(f"ts <= timestamp'{at(cut).isoformat()}'"))
    merged = users.apply_changes(stored, df.where(f"ts > timestamp'{at(cut).isoformat()}'"))
    got = {r.key: (r.info, r.change_id) for r in merged.collect()}
    assert got == model(rows)
    again = users.apply_changes(merged, df.where(f"ts > timestamp'{at(cut).isoformat()}'"))
    assert {r.key: (r.info, r.change_id) for r in again.collect()} == got


def test_diff_turns_one_snapshot_into_the_other(spark):
    rows = [(1, at(1), "a", "x"), (2, at(2), "b", "y"), (3, at(3), "c", "z"),
            (4, at(10), "a", "x2"), (5, at(11), "b", None), (6, at(12), "d", "w"),
            (7, at(13), "c", "q"), (8, at(14), "c", "z")]
    df = landed(spark, "user_changes", rows)
    a = current_table(df.where(f"ts <= timestamp'{at(5).isoformat()}'"))
    b = current_table(df)
    d = {r.key: (r.op, r.info) for r in users.diff(a, b).collect()}
    assert d == {"a": ("update", "x2"), "b": ("delete", None), "d": ("insert", "w")}


def test_lifecycle_counts(spark):
    rows = [(1, at(1), "a", "x"), (2, at(2), "a", None), (3, at(3), "a", "y"), (4, at(4), "a", None),
            (5, at(5), "b", None), (6, at(6), "b", ""), (3, at(3), "a", "y"),   # id 3 redelivered
            (7, at(7), None, "ghost")]
    got = {r.key: (r.changes, r.deletes, r.recreations, r.present)
           for r in users.lifecycle(users.distinct_changes(landed(spark, "user_changes", rows))).collect()}
    assert got == {"a": (4, 2, 1, False), "b": (2, 1, 1, True)}


def test_queries_match_reference_sql(spark, odd_dir):
    for name in ["user_table_current", "user_table_asof", "user_history_versions", "user_lifecycle_counts",
                 "user_keys_case_variants", "user_changelog_compacted", "user_table_merge", "user_table_diff",
                 "user_changes_ingest", "user_purchases_ingest"]:
        got = getattr(users, name)(spark, odd_dir).toPandas()
        assert_same_rows(got, duck(odd_dir, getattr(users, name.upper() + "_SQL")))


def test_published_tables_are_versions_not_overwrites(spark, scratch):
    from ledgerflow.sources import tables
    path = f"{scratch}/t"
    one = spark.createDataFrame([("a", 1)], "k string, n long")
    two = spark.createDataFrame([("a", 2)], "k string, n long")
    log = tables.commit(one, path, "b1")
    assert tables.commit(two, path, "b1") == log == tables.committed(spark, path)
    assert [tuple(r) for r in tables.read_current(spark, path).collect()] == [("a", 1)]
    tables.publish(two, path)
    assert [tuple(r) for r in tables.read_current(spark, path).collect()] == [("a", 2)]
    assert sorted(tuple(r) for r in tables.read_batches(spark, path).collect()) == [("a", 1), ("a", 2)]
    # A folder written without a commit (a crash before committing) stays invisible.
    one.write.parquet(f"{path}/data/999999999999-orphan")
    assert [tuple(r) for r in tables.read_current(spark, path).collect()] == [("a", 2)]
