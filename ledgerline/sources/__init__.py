"""Readers and decoders of the raw tables, and the file sinks."""
