"""Structured Streaming jobs that incrementally update tables from messages, counts and readings.

Uploads can arrive weeks late and must still be included, so no stream uses a watermark. Batch writes
are idempotent, so replays create no duplicates, and results are independent of arrival order.
"""
