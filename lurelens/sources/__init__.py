"""Readers and writers: input tables, tab-separated corpora, in-memory texts, result folders, HTTP fetching."""
