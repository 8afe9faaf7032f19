"""Structured Streaming jobs, built from the same operators as the batch jobs.

Each ``start_`` function stores its checkpoints and tables in one folder and returns a `LiveTable`
for each table. When restarted on that folder, it resumes without losing or duplicating rows. By
default a job processes all available data and stops; pass ``every="1 minute"`` to keep it running
on a processing-time trigger.

None of the jobs sets a watermark, because late-arriving reports must never be dropped.
"""
