"""Operators over DataFrames: reports, quality checks, loads, sketches and models."""
