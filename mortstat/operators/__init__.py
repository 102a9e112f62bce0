"""Reusable DataFrame operators: cohorts, slot pivot, time-valid lookups, hospital records."""
