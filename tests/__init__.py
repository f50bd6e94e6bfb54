"""Tests for the tracemart library."""
