"""Column expressions for string parsing, money, business keys and dates."""
