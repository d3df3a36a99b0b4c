"""Readers and writers: declared-schema table scans, document parsing, sinks."""
