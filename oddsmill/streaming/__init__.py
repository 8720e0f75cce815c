"""Structured Streaming jobs that incrementally update tables from the feed.

Lines can arrive hours late and whole captures can be resent, so the jobs use no watermarks and
never drop late rows. Every job can resume after a restart and handles retried batches idempotently.
"""
