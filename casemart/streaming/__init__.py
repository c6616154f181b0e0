"""Structured Streaming jobs that update stored tables as notifications or files arrive.

Each job returns a started streaming query. By default it processes the available data and stops; with a trigger interval
in `every` (such as "1 minute") it keeps running. After a stop or crash, a restarted job resumes from its checkpoint.
"""
