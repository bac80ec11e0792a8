"""Column expressions shared by the marts: calendar parts, classifiers, parsing."""
