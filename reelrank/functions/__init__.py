"""Column expressions shared by the operators (weights, attribute lists, store keys, JSON)."""
