"""Column expressions shared by the operators: money, event time and text."""
