"""Restartable streaming queries that update stored tables as files arrive in a directory.

Each query stores its checkpoint alongside its tables in the output directory. When restarted on
that directory, it resumes from the checkpoint with exactly-once semantics.
"""
