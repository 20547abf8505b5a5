"""Operators for building, profiling and ranking link graphs."""
