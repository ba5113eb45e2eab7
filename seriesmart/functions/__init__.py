"""Column expressions shared by the operators: numbers, dates and API payload items."""
