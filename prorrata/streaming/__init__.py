"""Structured Streaming jobs that update tables incrementally.

Late payments must never be dropped from the accounts, so state cannot be evicted by a watermark.
State that grows with payment volume is therefore kept in stored tables instead of executor memory:
each micro-batch reads the rows for its own keys and writes only the rows it changes.
"""
