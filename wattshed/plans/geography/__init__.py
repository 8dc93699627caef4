"""Geospatial jobs: relationships between regions, border proximity and cross-border analysis."""
