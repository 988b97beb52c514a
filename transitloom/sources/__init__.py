"""Readers and writers for input tables, archives, pages, payloads and stored datasets."""
