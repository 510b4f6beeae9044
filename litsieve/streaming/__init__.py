"""Structured Streaming jobs that update a living review as files arrive.

Each job starts a streaming query and returns it. Without an `interval`, the query processes the
available data and stops; with one, it keeps running. The checkpoint is stored with the output
table, so restarting a job on the same store resumes it. No job uses a watermark, because
late-arriving files must always be processed.
"""
