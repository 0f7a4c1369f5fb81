"""Table readers and writers, raw line sources and sinks."""
