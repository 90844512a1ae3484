"""Readers and writers for input tables, the outlook service, JSON, CSV and stored tables."""
