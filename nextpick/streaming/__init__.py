"""Structured Streaming jobs that update published tables as input files arrive.

Rerun a job with the same ``output`` to resume from its checkpoint.
"""
