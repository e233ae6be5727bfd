"""Restartable Structured Streaming jobs over the landed topics.

Every job reads with a declared schema, de-duplicates redelivered records
in checkpointed state (no watermark: a record counts however late it
arrives), and publishes each micro-batch through foreachBatch as a
committed batch of a keyed sink (ledgerflow.sources.tables): a batch
replayed after a failure carries the same rows and is not published twice.
"""
