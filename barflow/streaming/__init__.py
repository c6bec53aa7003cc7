"""Structured Streaming jobs over the provider feed."""
