"""Structured Streaming jobs.

Each job reads a table's files as a stream and writes every micro-batch with
``foreachBatch`` into keyed tables through an idempotent merge.  Spark's
checkpoint gives at-least-once delivery of micro-batches; the keyed merge
makes a replayed batch a no-op, so results are exactly-once across restarts.
No row is dropped for arriving late, and the result does not depend on how
the input is split into micro-batches.
"""
