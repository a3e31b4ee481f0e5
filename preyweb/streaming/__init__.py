"""Structured Streaming jobs that incrementally update tables as records arrive in an inbox.

Records may be duplicated or arrive arbitrarily late, so no stream uses a watermark. Each job
can be stopped at any point and restarted on the same folders.
"""
