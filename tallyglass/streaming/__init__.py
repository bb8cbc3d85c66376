"""Streaming jobs that incrementally update a stored table as new files arrive.

Each job keeps its table and checkpoint under one folder. When restarted on that folder after a stop or
failure, it resumes without data loss or duplicates, because batch writes are idempotent.
"""
