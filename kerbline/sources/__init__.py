"""Readers for downloaded files, shapefiles and relational databases."""
