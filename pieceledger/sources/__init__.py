"""Readers and writers: stored tables, snapshot files, versioned state, JDBC."""
