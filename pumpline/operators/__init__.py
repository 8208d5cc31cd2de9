"""DataFrame-to-DataFrame operators over feed rows, the lake and reference tables."""
