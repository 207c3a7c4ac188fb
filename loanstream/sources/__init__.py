"""Sources and sinks for loan data: topics, text files, stored tables and the archive."""
