"""Jobs: storage layouts, incremental maintenance, table maintenance and the runnable job set."""
