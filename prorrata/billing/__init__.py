"""Allocation of building charges to units, and per-unit accounting."""
