from datetime import datetime, timezone
from ledgerflow.sources.kafka import as_landed, writer_options


def test_topic_rows_become_a_landed_table(spark):
    ts = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(b"ann", b'{"amount":1}', 0, 7, ts), (None, b"\xff\xfe", 1, 3, ts)]
    src = spark.createDataFrame(rows, "key binary, value binary, partition int, offset long, timestamp timestamp")
    got = as_landed(src).collect()
    assert [(r.record_id, r.key, r.value) for r in got] == [(7, "ann", '{"amount":1}'), ((1 << 48) + 3, None, "��")]


def test_writer_asks_for_full_acknowledgement_and_idempotent_retries():
    options = writer_options("host:9092", "/shared/checkpoint", topic="balances", **{"kafka.retries": "9"})
    assert options == {"kafka.bootstrap.servers": "host:9092", "kafka.acks": "all", "kafka.enable.idempotence": "true",
                       "kafka.retries": "9", "checkpointLocation": "/shared/checkpoint", "topic": "balances"}
