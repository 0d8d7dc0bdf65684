"""Transformations for LinkedIn accounts, Facebook pages and their posts."""
