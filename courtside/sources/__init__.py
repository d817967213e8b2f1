"""Readers and writers: source snapshots, the change feed and the warehouse store."""
