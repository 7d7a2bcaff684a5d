"""Structured Streaming jobs that incrementally update stored tables as rows arrive.

Documents can arrive months late or be future-dated, and must still be counted. Jobs therefore never drop rows behind a
watermark or after the run date, and also store the data that later run dates will need. State is kept in tables rather
than in the streaming state store, which lets adaptive query execution split hot keys. Each job resumes from its
checkpoint, and batch writes are idempotent. Every micro-batch re-reads the header table to pick up new files.
"""
