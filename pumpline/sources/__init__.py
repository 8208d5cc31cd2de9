"""Readers and writers at the edges: the lake, feeds, archives, pages, CSV, quotes."""
