"""Recommendation: rating tables, baselines, factor models, top-k lists and their evaluation."""
