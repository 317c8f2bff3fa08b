"""Column expressions shared by the operators: JSON fields, times, text."""
