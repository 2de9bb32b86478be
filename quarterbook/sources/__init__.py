"""Scans and sinks: source tables, ZIP archives, CSV stage files and warehouse files."""
