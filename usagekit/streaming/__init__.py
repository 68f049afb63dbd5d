"""Structured Streaming jobs that reuse the batch plans.

Each micro-batch result is written under ``<sink>/batch_id=N`` with overwrite,
so a replayed batch rewrites the same files and never counts twice; readers
combine the batch folders (sum, min or latest). Stream progress lives in the
checkpoint folder, so a stopped job resumes where it stopped.
"""
