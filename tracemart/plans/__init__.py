"""Warehouse batch jobs that read and overwrite tables and record their lineage."""
