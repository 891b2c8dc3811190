"""Readers and writers: stored tables, bar files, messages, statistics table."""
