"""Idempotent incremental jobs that resume from checkpoints."""
