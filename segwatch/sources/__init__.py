"""Readers and writers at the edges: archived topic tables, Kafka, files."""
