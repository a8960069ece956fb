"""Reusable job steps that take DataFrames and return DataFrames or models."""
