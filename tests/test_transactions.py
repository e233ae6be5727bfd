import json
from datetime import datetime, timezone

import pytest

from ledgerflow.plans import transactions as tx
from tests.support import assert_same_rows, at, duck, landed

AMOUNTS = [
    ('{"amount":12}', 12),
    ('{"amount":12.9}', 12),
    ('{"amount":-12.9}', -12),
    ('{"amount":"12"}', 12),
    ('{"amount":"12.9"}', 12),
    ('{"amount":"x"}', 0),
    ('{"amount":true}', 1),
    ('{"amount":false}', 0),
    ('{"amount":null}', 0),
    ('{"amount":[1]}', 0),
    ('{"amount":{"v":3}}', 0),
    ('{"amount":9007199254740993}', 9007199254740993),
    ('{"amount":" 17 "}', 17),
    ('{"amount":""}', 0),
    ('{"amount":"n/a"}', 0),
    ('{"amount":"-0.5"}', 0),
    ('{"amount":1e3}', 1000),
    ('{"amount":18446744073709551621}', 5),
    ('{"amount":-18446744073709551621}', -5),
    ('{"amount":9223372036854775808}', -9223372036854775808),
    ('{"amount":123456789012345678901234567890123456789012}', 123456789012345678901234567890123456789012
     % 2 ** 64 - (2 ** 64 if 123456789012345678901234567890123456789012 % 2 ** 64 >= 2 ** 63 else 0)),
    ('{"amount":1,"amount":25}', 25),
    ('{\n "time": "x", "amount": 7, "name": "a", "note": "long"\n}', 7),
]

BAD = [
    ('{"name":"a"}', "no_amount"),
    ('{oops', "malformed"),
    ('', "malformed"),
    ('   ', "malformed"),
    ('{"name":"a","amou', "malformed"),
    ('[]', "not_object"),
    ('12', "not_object"),
    ('"text"', "not_object"),
    ('null', "not_object"),
]


def parse(spark, values):
    raw = landed(spark, "bank_transactions", [(i, at(i), "k", v) for i, v in enumerate(values)])
    return raw


@pytest.mark.parametrize("value,amount", AMOUNTS)
def test_lenient_amount(spark, value, amount):
    rows = tx.good_transactions(parse(spark, [value])).collect()
    assert [r.amount for r in rows] == [amount]


def test_bad_records_and_reasons(spark):
    raw = parse(spark, [v for v, _ in BAD])
    got = {r.record_id: r.reason for r in tx.bad_transactions(raw).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(BAD)}
    assert tx.good_transactions(raw).count() == 0


def test_null_keys_values_and_copies(spark):
    raw = landed(spark, "bank_transactions", [
        (1, at(1), "a", '{"amount":1}'), (1, at(1), "a", '{"amount":1}'),   # redelivered copy
        (2, at(2), None, '{"amount":5}'), (3, at(3), "b", None), (4, at(4), "b", "{bad"),
    ])
    assert [r.record_id for r in tx.good_transactions(raw).collect()] == [1]
    fig = tx.feed_figures(raw).first().asDict()
    assert fig == {"rows": 5, "records": 4, "copies": 1, "null_keys": 1, "null_values": 1,
                   "bad": 1, "good": 1, "total_amount": 1}


def test_name_and_event_time(spark):
    values = [
        '{"name":"a","amount":1,"time":"2026-03-01T10:00:00Z"}',
        '{"name":7,"amount":1,"time":"2026-03-01T10:00:00.123456789Z"}',
        '{"amount":1,"time":"2026-03-01 10:00:00Z"}',
        '{"amount":1,"time":"2026-02-30T10:00:00Z"}',
        '{"amount":1,"time":"2026-03-01T10:00:00.5Z"}',
    ]
    rows = sorted(tx.good_transactions(parse(spark, values)).collect())
    utc = timezone.utc
    assert [r.name for r in rows] == ["a", None, None, None, None]
    assert [r.event_time for r in rows] == [
        datetime(2026, 3, 1, 10, tzinfo=utc).astimezone().replace(tzinfo=None),
        datetime(2026, 3, 1, 10, 0, 0, 123456, tzinfo=utc).astimezone().replace(tzinfo=None),
        None, None,
        datetime(2026, 3, 1, 10, 0, 0, 500000, tzinfo=utc).astimezone().replace(tzinfo=None),
    ]


def test_published_json_parses_back(spark):
    raw = landed(spark, "bank_transactions", [
        (1, at(1), 'Zoë "Q" \\ \t', '{"amount":"12.7","time":"2026-03-01T10:00:00.5Z"}'),
        (2, at(2), "b", '{"amount":-3}'),
    ])
    good = tx.good_transactions(raw)
    out = {r.record_id: r.value for r in tx.as_published_json(good).collect()}
    assert out[1] == ('{"name":"Zoë \\"Q\\" \\\\ \\t","amount":12,'
                      '"time":"2026-03-01T10:00:00.500000Z"}')
    again = tx.good_transactions(landed(spark, "bank_transactions",
                                        [(i, at(0), json.loads(v)["name"], v) for i, v in out.items()]))
    back = {r.record_id: (r.key, r.amount, r.event_time) for r in again.collect()}
    orig = {r.record_id: (r.key, r.amount, r.event_time or r.ts) for r in good.collect()}
    assert back == orig


def test_queries_match_reference_sql(spark, odd_dir):
    for name in ["transactions_parsed", "transactions_invalid", "transactions_observed", "transactions_json",
                 "transactions_name_mismatch", "transactions_late"]:
        got = getattr(tx, name)(spark, odd_dir).toPandas()
        assert_same_rows(got, duck(odd_dir, getattr(tx, name.upper() + "_SQL")))


def test_ingest_writes_typed_table_quarantine_and_figures(spark, odd_dir, scratch):
    from ledgerflow.sources import tables
    from ledgerflow.sources.landed import read_landed
    raw = read_landed(spark, odd_dir, "bank_transactions")
    got = tx.run_transactions_ingest(spark, raw, scratch).toPandas()
    assert_same_rows(got, duck(odd_dir, tx.TRANSACTIONS_PARSED_SQL))
    assert_same_rows(tables.read_current(spark, f"{scratch}/quarantine").toPandas(),
                     duck(odd_dir, tx.TRANSACTIONS_INVALID_SQL))
    assert_same_rows(tables.read_current(spark, f"{scratch}/figures").toPandas(),
                     duck(odd_dir, tx.TRANSACTIONS_OBSERVED_SQL))


def test_text_after_the_json_value_is_malformed(spark):
    values = {1: '{"amount":1}{"amount":2}', 2: '{"amount":1}}', 3: '{"amount":1},{"amount":2}', 4: '{"amount":1}],[1', 5: ' {"amount":1,"tags":[1]} ', 6: ""}
    rows = [(i, at(i), "a", v) for i, v in values.items()]
    got = {r.record_id: r.reason for r in tx.bad_transactions(landed(spark, "bank_transactions", rows)).collect()}
    assert got == {1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed", 6: "malformed"}


def test_amounts_near_the_long_limits_and_times_with_a_line_break(spark):
    rows = [(1, at(1), "a", '{"amount":"9.21e18"}'), (2, at(2), "a", '{"amount":"-9.21e18"}'), (3, at(3), "a", '{"amount":"1e20","time":"2026-03-01T00:00:00Z\\n"}')]
    got = {r.record_id: (r.amount, r.event_time) for r in tx.good_transactions(landed(spark, "bank_transactions", rows)).collect()}
    assert got == {1: (9210000000000000000, None), 2: (-9210000000000000000, None), 3: (2 ** 63 - 1, None)}


def test_figures_of_an_empty_feed_are_zero(spark):
    row = tx.feed_figures(landed(spark, "bank_transactions", [])).first()
    assert set(row.asDict().values()) == {0}
