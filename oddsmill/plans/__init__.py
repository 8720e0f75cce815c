"""End-to-end jobs that run several stages against a warehouse."""
