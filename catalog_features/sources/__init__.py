"""Readers for the catalogue tables, the feed-line parser and result sinks."""
