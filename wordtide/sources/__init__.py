"""Readers for stored tables, file streams, Kafka topics and web pages."""
