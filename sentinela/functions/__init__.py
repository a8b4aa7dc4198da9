"""Column expressions: calendar, numbers, classes and report text."""
