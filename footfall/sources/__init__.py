"""Readers for tables, files, Kafka topics and sockets, all with explicit schemas."""
