"""Column expressions shared by the operators: JSON typing, numeric text, NaN-aware tests."""
