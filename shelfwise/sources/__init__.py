"""Readers and writers: fixed-schema scans of the raw tables and the sinks."""
