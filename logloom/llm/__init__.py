"""Operators that turn web pages and documents into training data for language models."""
