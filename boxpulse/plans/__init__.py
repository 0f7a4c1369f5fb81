"""Jobs: whole runs that read stored tables, compute and write results."""
