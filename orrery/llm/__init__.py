"""Operators that prepare text, page and chat tables for training language models."""
