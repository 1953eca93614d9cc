"""Structured Streaming forms of the jobs whose input arrives as a stream."""
