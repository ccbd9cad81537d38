"""Incremental jobs over arriving review lines (Structured Streaming).

Arriving lines are read with the file source from a landing folder.  Every
job first drops lines logged twice (identical copies share their
``received_at``, so a watermark on it bounds the de-duplication state),
then either writes rows with the exactly-once file sink or maintains
running aggregates in update mode.  Aggregates go to a changelog sink that
writes each micro-batch into its own folder, overwriting it on replay, so a
restarted query never adds a batch twice; readers take the latest row per
key.
"""
