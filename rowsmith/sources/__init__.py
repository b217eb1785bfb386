"""Readers and writers: source tables, CSV stages, load targets, JDBC, push events."""
