"""Incremental work: feed ingest that resumes from saved progress, folder-day reloads, and
running totals over a stream of report rows where a redelivered file supersedes its earlier rows."""
