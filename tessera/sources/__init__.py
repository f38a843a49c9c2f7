"""Readers, writers and storage: text lines, staged results, versioned tables and stream sources."""
