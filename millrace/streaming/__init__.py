"""Streaming runtime: job paths, fault-tolerant sinks and keyed state."""
