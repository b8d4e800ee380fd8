"""Scoring models trained on historical transactions."""
