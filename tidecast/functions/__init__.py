"""Column expressions shared by the operators: dates, numerics and text."""
