from pyspark.sql import functions as F

from ledgerflow.functions.partitions import murmur2
from ledgerflow.plans import feed, fields, restatement
from ledgerflow.plans.transactions import good_transactions
from tests.support import assert_same_rows, at, duck, landed

DAY = 86_400


def plain_murmur2(data: bytes) -> int:
    m, h = 0x5BD1E995, 0x9747B28C ^ len(data)
    for i in range(0, len(data) - 3, 4):
        k = int.from_bytes(data[i:i + 4], "little") * m % 2**32
        h = h * m % 2**32 ^ (k ^ k >> 24) * m % 2**32
    if rest := data[len(data) // 4 * 4:]:
        h = (h ^ int.from_bytes(rest, "little")) * m % 2**32
    h = (h ^ h >> 13) * m % 2**32
    return h ^ h >> 15


def test_murmur2_of_keys_of_every_length(spark):
    keys = ["abc", "", *("äz€9~"[:n] * n for n in range(1, 6)), *("x" * n for n in range(12)), "long key " * 30]
    rows = spark.createDataFrame([(k,) for k in [*keys, None]], "key string").select("key", murmur2(F.col("key").cast("binary")).alias("h")).collect()
    assert {r.key: r.h for r in rows} == {None: None} | {k: plain_murmur2(k.encode()) for k in keys}
    assert {r.h for r in rows if r.key == "abc"} == {479470107}


def test_feed_holds_every_record_once_with_equal_keys_together(spark, odd_dir):
    rows = feed.topics_feed(spark, odd_dir)
    assert_same_rows(rows.drop("partition").toPandas(), duck(odd_dir, feed.TOPICS_FEED_KEYS_SQL))
    keys = rows.select("key", "partition").distinct().collect()
    assert all(r.partition == (None if r.key is None else plain_murmur2(bytes(r.key)) % 2**31 % 2) for r in keys)


def test_fields_of_the_transaction_feed(spark, odd_dir):
    assert_same_rows(fields.transactions_schema(spark, odd_dir).toPandas(), duck(odd_dir, fields.TRANSACTIONS_SCHEMA_SQL))


def test_types_of_json_fields(spark):
    values = ['{"a": 1, "a": 1.0, "b": null, "n": 1e3}', '{"a": ' + "9" * 50 + ', "b": {}, "A": [1], "\\u0061b": true}', "{}", "[1]", "{", None, '{"a": -0, "b": "1", "n": 12345678901234567890}']
    rows = fields.json_fields(landed(spark, "bank_transactions", [(i, at(i), "k", v) for i, v in enumerate(values)])).collect()
    assert {(r.field, r.type, r.records, r.optional) for r in rows} == {
        ("a", "number", 1, True), ("a", "integer", 2, True), ("b", "null", 1, True), ("b", "object", 1, True), ("b", "string", 1, True),
        ("n", "number", 1, True), ("n", "integer", 1, True), ("A", "array", 1, True), ("ab", "boolean", 1, True)}


def test_restated_balances(spark, odd_dir):
    assert_same_rows(restatement.balance_restated(spark, odd_dir).toPandas(), duck(odd_dir, restatement.BALANCE_RESTATED_SQL))


def test_reported_closings_stay_when_late_transactions_arrive(spark, scratch):
    rows = [(1, at(0), "ann", '{"amount": 5}'), (2, at(DAY), "ann", '{"amount": 1}')]
    late = [(3, at(3 * DAY), "ann", '{"amount": 10, "time": "2026-03-01T12:00:00Z"}')]
    run = lambda records: {(r.day.day, r.reported, r.late, r.balance) for r in restatement.run_restatement(good_transactions(landed(spark, "bank_transactions", records)), scratch).collect()}
    assert run(rows) == {(1, 5, 0, 5), (2, 6, 0, 6)}
    assert run(rows + late) == run(rows + late) == {(1, 5, 1, 15), (2, 6, 1, 16)}
