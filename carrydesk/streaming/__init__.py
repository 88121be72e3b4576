"""Structured Streaming jobs that apply each micro-batch to a store exactly once."""
