"""Shared column expressions: text cleaning, exact rounding, ordering, JSON fields."""
