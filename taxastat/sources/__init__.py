"""Readers and writers: ordered table scans, ingest with quarantine, delimited files, layers."""
