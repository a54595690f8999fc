"""Text processing jobs that tokenize lines and count, route and enrich the resulting words."""
