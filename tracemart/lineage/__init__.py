"""Build and send run events, and analyze them for job and dataset lineage."""
