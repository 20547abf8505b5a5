"""Gaussian anomaly detection: fitting, scoring, threshold selection and evaluation."""
