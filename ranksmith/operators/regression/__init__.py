"""Least squares and related regression methods."""
