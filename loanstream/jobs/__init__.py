"""Batch jobs that read and write folders. Each can be rerun without losing or duplicating rows."""
