"""Column expressions shared by the operators: tokens, message bodies and JSON renderings."""
