"""Readers: fixed-schema tables, file streams and strict parsing of JSON request lines."""
