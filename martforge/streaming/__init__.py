"""Structured Streaming jobs: facts kept current as log files arrive, and continuous report loading.

Every stream keeps its progress and aggregation state in a checkpoint
folder, so a stopped stream started again with the same folder continues
where it stopped.
"""
