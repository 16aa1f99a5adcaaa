"""Structured Streaming jobs that incrementally update tables as readings arrive.

The service revises readings weeks later, so late data cannot be dropped and no result is ever
final. That rules out event-time watermarks, and with them Spark's streaming deduplication, session
windows and stream-stream joins. Instead, these jobs store readings in a table, resolve revisions
with an idempotent, order-independent rule, and recompute only what each micro-batch affects.
"""
