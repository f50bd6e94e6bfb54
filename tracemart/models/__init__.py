"""Warehouse models: staging tables, the order fact table, marts, and audits of dropped or unmatched rows."""
