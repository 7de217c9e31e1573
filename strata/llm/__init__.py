"""Operators that prepare text, vector and web-page tables for model training."""
