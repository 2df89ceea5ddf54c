"""Structured Streaming intake of collected posts."""
