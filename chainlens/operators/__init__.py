"""Table-level operators: validation, decoding, deduplication, sinks and loads."""
