"""Readers and writers: explicit-schema table scans, CSV round trips, synthetic data."""
