"""Readers and writers: table folders, archive files, keyed JSON, changelogs."""
