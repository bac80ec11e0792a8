"""Reusable DataFrame operators: ratios, windows, grids, alignment and ranking."""
