"""Column expressions for money, time and contact details."""
