"""Structured Streaming jobs: incremental loads into the raw table, the clean-table refresh and live monitors.

Every job runs with ``trigger(availableNow=True)``: it processes everything
that has arrived, in bounded micro-batches, then stops. Progress lives in a
checkpoint folder per query, so a rerun handles only new input and a stopped
run resumes where the last committed micro-batch ended.
"""
