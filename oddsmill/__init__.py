"""Spark pipelines that turn raw betting-exchange JSON into a validated, queryable price history."""

__version__ = "0.1.0"
