"""Batch jobs that read a source, apply plans, and write or publish the result. All are safe to rerun."""
