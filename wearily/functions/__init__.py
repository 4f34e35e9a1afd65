"""Column expressions for strict parsing, profile and heart rate features, arrays and windows."""
