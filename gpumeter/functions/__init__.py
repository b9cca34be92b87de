"""Column expressions shared by every operator: time, classification and exact rounding."""
