"""Batch jobs that build and update the stored bronze, silver and gold layers."""
