"""Column expressions for dates, holidays, money and statistics, made of built-in functions only."""
