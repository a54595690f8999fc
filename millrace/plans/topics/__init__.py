"""Topic-level jobs for copying, compacting, decoding, routing and monitoring records."""
