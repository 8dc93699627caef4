"""Readers for the raw tables: Parquet directories, relational databases and shapefiles."""

from wattshed.sources.tables import Layer, Source, Tables

__all__ = ["Layer", "Source", "Tables"]
