"""Every query of the library by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import balances, enrichment, erasure, feed, fields, quality, restatement, topics, transactions, users, words
from ledgerflow.streaming import balances as stream_balances
from ledgerflow.streaming import enrichment as stream_enrichment
from ledgerflow.streaming import figures, replays
from ledgerflow.streaming import topics as stream_topics
from ledgerflow.streaming import users as stream_users
from ledgerflow.streaming import words as stream_words

Query = Callable[[SparkSession, str], DataFrame]

# Query functions take (spark, data_dir); the names below are the public ones.
NAMES = {
    transactions: ["transactions_parsed", "transactions_invalid", "transactions_observed", "transactions_json",
                   "transactions_name_mismatch", "transactions_late", "transactions_ingest"],
    balances: ["balance_final", "balance_running", "balance_at_time", "balance_daily_close",
               "balance_incremental", "balance_records_encoded", "account_summary", "amount_quantiles_approx",
               "active_accounts_daily_approx", "balance_enriched", "balance_job",
               "overdraft_periods"],
    words: ["word_tokens", "word_count", "word_count_running", "word_count_top", "word_first_seen",
            "word_new_per_day", "word_count_daily", "word_count_incremental", "word_count_records_encoded",
            "lines_observed", "word_distinct_approx", "word_top_approx", "word_count_job", "lines_ingest"],
    users: ["user_table_current", "user_table_asof", "user_history_versions", "user_lifecycle_counts",
            "user_keys_case_variants", "user_changelog_compacted", "user_table_merge", "user_table_diff",
            "user_changes_ingest", "user_purchases_ingest"],
    enrichment: ["enrich_asof_left", "enrich_asof_inner", "enrich_snapshot_left", "enrich_snapshot_inner",
                 "enrich_misses", "enrich_repaired", "enrich_observed", "purchase_counts_per_user",
                 "purchase_item_counts", "purchase_balance_asof", "purchase_context_asof",
                 "transactions_enriched_asof", "enrich_job"],
    quality: ["redelivered_records"],
    topics: ["topic_ingest", "topic_gaps", "balance_takeover", "topics_job"],
    feed: ["topics_feed"],
    fields: ["transactions_schema"],
    restatement: ["balance_restated"],
    erasure: ["enrich_erasure", "topic_erasure"],
    stream_topics: ["topics_stream"],
    replays: ["balance_stream_restart", "enrich_stream_replay"],
    figures: ["streams_observed"],
    stream_balances: ["balance_stream", "balance_stream_totals"],
    stream_enrichment: ["enrich_stream"],
    stream_users: ["user_table_stream"],
    stream_words: ["word_count_stream"],
}


def queries() -> dict[str, Query]:
    """Query name -> function of (spark, data_dir)."""
    return {name: getattr(module, name) for module, names in NAMES.items() for name in names}
