"""Batch jobs that publish tables. Each can be safely interrupted and rerun."""
