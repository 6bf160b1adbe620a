"""Data sources and sinks for reading and writing tables."""
