"""Generators and scorers that learn from real data instead of sampling uniformly."""
