"""Whole jobs built from the operators: line lists, periods, register analytics."""
