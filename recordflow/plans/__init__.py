"""Batch jobs: operators composed with warehouse tables and the audit log."""
