"""File readers and writers. Paths may be on any Hadoop-compatible file system."""
