"""The wide odds table and the history table it is loaded into."""
