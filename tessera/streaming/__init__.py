"""Structured Streaming jobs whose stored results survive restarts without double counting."""
