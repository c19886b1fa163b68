"""Structured Streaming versions of the incremental jobs.

Every stream runs with a checkpoint under the result folder, keyed by its
source, so a stopped run resumes from its saved offsets and state.  Sinks
are exactly-once: the file sink through its commit log, and foreachBatch
writers by overwriting the folder of their batch id, so a replayed batch
replaces its own output instead of adding to it.

Each job reads at most ``max_files`` landed files per micro-batch (100 by
default), which bounds the size of a batch however much has landed.
"""
