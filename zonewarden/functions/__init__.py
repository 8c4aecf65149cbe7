"""Column expressions: text cleaning, addresses and ports."""
