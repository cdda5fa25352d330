"""Structured Streaming entry points, invoked the same way as the batch jobs.

Late-arriving rows are never dropped, so no stream uses a watermark. Each micro-batch is published
as one warehouse version, which makes replaying a batch after a restart idempotent.
"""
