"""Readers and writers: explicit-schema table scans, the nested web export, sinks."""
