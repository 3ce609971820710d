"""Readers and writers: raw log ingest, side inputs, report sinks and stores."""
