import json
import os

import pytest

from ledgerflow.plans import users
from ledgerflow.plans.enrichment import ENRICH_JOB_SQL
from ledgerflow.sources.landed import stream_landed
from ledgerflow.streaming import users as su
from tests.support import T0, assert_same_rows, at, duck, publish, stage_slices
from datetime import timedelta

CUTS = [T0 + timedelta(days=d) for d in (8, 16, 24)]


def run_twice(start_stream, staged_sets, out_dir):
    """Feed the first two slices, stop, add the rest, restart on the same checkpoint."""
    for staged in staged_sets:
        publish(staged, 0, 2)
    for q in start_stream():
        q.awaitTermination()
    for staged in staged_sets:
        publish(staged, 2, len(staged))
    for q in start_stream():
        q.awaitTermination()


def test_user_table_stream_equals_current_table(spark, odd_dir, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    staged = stage_slices(odd_dir, "user_changes", src, CUTS, redeliver=10)

    def start():
        changes = stream_landed(spark, src, "user_changes", 1)
        return [su.start_user_table_stream(changes, f"{out}/users", f"{out}/_checkpoint")]
    run_twice(start, [staged], out)
    assert_same_rows(su.read_user_table(spark, f"{out}/users").toPandas(),
                     duck(odd_dir, users.USER_TABLE_CURRENT_SQL))


def kept_keys(spark, checkpoint):
    """The keys that the stream's last stateful operator has state for."""
    entries = spark.read.format("statestore").load(checkpoint).selectExpr("value.groupState.kept AS kept").collect()
    return {name for entry in entries for name, *_ in json.loads(entry.kept)}
