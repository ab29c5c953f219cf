"""Readers and writers: declared table schemas, CSV in and out, validated ingest."""
