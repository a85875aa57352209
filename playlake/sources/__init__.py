"""Readers, decoders and writers for topics, CSV files, the lake and stored tables."""
