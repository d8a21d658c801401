"""Readers for landed tables and the text formats they carry."""
