"""ledgerflow: keyed-record analytics on Spark.

Word counts over text lines, per-account balances from JSON transactions,
current tables from changelogs of upserts and deletes, and enrichment of
purchases through snapshot and point-in-time lookups -- as DataFrame
transforms for batch tables and as restartable Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
