"""Data quality check suites for the marketplace, and reports that explain their results."""
