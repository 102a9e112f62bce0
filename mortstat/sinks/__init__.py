"""Writing results: cohort exports and versioned tables."""
