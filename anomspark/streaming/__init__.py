"""Structured Streaming jobs: log ingest, baseline scoring and continuously maintained tables.

Every stream writes through ``foreachBatch``: each micro-batch's output goes to
its own ``_batch=<id>`` (or key-range) partition and is written with dynamic
partition overwrite, so a micro-batch that is replayed after a failure
replaces exactly what it wrote before.  Together with the checkpointed source
offsets this gives exactly-once tables across stops and restarts.
"""
