"""Readers and writers: stored tables, CSV report feeds, the name mapping, exports, catalog."""
