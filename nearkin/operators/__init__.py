"""Distributed operators that take and return DataFrames, independent of file formats and paths."""
