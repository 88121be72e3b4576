"""Batch jobs that modify a store. Each commits atomically, so it is safe to retry."""
