"""Structured Streaming form of the tolling job.

The stream is staged:

1. :mod:`~tollway.streaming.admission` reads the record table as a stream in
   stored order and admits every row that is not late (more than the allowed
   delay older than the newest row stored before it), writing the admitted
   rows to a staging table.
2. :mod:`~tollway.streaming.windows` runs watermarked window aggregations over
   the staging table: vehicle counts, average velocity, stopped vehicles,
   accidents and accident zones.
3. :mod:`~tollway.streaming.horizon` advances the per-vehicle accounts and
   emits tolls, alerts, notifications, charges and answers for every span of
   event time that no admissible row can still change.

Every stage checkpoints its progress and writes each output exactly once, so
a query can be stopped and restarted at any point.
"""
