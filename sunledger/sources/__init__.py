"""Readers and writers for every format and table layout that the jobs use."""
