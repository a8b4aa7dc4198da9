"""Readers, writers and storage helpers for the surveillance tables."""
