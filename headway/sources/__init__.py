"""Readers and writers: stored tables, landed feed payloads, GTFS text files and archives."""
