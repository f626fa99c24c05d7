"""Structured Streaming versions of the farm jobs: loads, audits, alerts and continuously updated totals."""
