"""Structured Streaming versions of the consolidation jobs.

Sources are read with ``readStream`` (new files of a folder, or one dataset),
per-key state is kept by streaming aggregations in the state store, and each
micro-batch overwrites the maintained tables through ``foreachBatch``, which
is idempotent when a batch is replayed after a restart.  Results that depend
on the whole input, such as the percentage rescale, are resolved when the
maintained tables are read, so arrival order and batching never change them.
"""
