"""Operators that clean, score and prepare text for training language models."""
