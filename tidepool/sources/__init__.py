"""Readers for the lake's inputs: Parquet tables, JSON exports and the click topic."""
