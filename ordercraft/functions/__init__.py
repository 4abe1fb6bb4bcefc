"""Column helpers used across the operators and reports."""
