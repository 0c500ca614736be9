"""Evaluation metrics for predictions, matched pairs and hash settings."""
