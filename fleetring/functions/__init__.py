"""Column expressions shared by the operators: JSON payload access and formatting."""
