"""Reusable DataFrame transformations. None of them reads a source or writes a result."""
