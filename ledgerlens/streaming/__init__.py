"""Structured Streaming jobs over arriving payment extract lines."""
