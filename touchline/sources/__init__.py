"""Readers for landed tables and season files, and writers of result tables."""
