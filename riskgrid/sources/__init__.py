"""Declared schemas, readers for the raw inputs, and table sinks."""
