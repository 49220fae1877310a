"""Metrics rendered as text, and batch inference with a language model."""
