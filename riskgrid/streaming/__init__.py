"""Structured Streaming jobs over arriving orders and payment callbacks."""
