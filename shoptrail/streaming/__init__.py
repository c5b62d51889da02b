"""Structured Streaming jobs.

Each job resumes from its own checkpoint directory. By default it processes the available data
and stops; use :class:`~shoptrail.streaming.runner.RunOptions` to keep it running.
"""
