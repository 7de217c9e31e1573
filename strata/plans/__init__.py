"""Warehouse jobs: historical load, change batches, alerts, validation and audits."""
