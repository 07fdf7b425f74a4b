"""Exact per-group statistics that stay distributed under heavy data skew."""
