"""Streaming jobs that incrementally update a table as files arrive.

Each ``stream_*`` function processes the available input and returns the table. Calling it again with the
same ``store_dir`` resumes where it stopped; given a ``Pace`` with an interval, it keeps running.
Late rows are never dropped, and results do not depend on micro-batch boundaries.
"""
