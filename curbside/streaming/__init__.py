"""Structured Streaming jobs that update tables incrementally with exactly-once semantics.

Late data is always accepted, so these jobs use no watermark. State is stored in the tables
themselves, so it uses no executor memory and can be queried like any other table.
"""
