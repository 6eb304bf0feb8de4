"""Column expressions used inside the operators: labels, tiers, date rules, parsing."""
