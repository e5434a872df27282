"""Shared corpus utilities: word splitting, intermediate tables, packed arrays and link graphs."""
