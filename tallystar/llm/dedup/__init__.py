"""Exact and near-duplicate detection and removal."""
