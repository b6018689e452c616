"""Resumable end-to-end jobs that chain builds, loads, checks and reports."""
