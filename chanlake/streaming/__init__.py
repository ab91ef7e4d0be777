"""Structured Streaming jobs: lake files and detector attempts as they arrive.

Progress lives in each query's checkpoint folder, so a stopped query resumes
where it stopped.  Appends are idempotent per micro-batch and stateful
results are appended as new versions by key, so a replayed micro-batch never doubles rows.
"""
