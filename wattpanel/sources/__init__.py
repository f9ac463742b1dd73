"""Readers and writers. Paths are passed as arguments and can use any file system Spark supports."""
