"""Readers for the landing feeds and the raw tables, and catalog helpers."""
