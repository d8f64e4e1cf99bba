"""Preparing text for language-model training."""
