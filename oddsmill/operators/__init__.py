"""Relational operators that preserve parallelism under data skew."""
