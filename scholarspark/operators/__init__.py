"""Reusable DataFrame operators: versions, id maps, panels, pivots."""
