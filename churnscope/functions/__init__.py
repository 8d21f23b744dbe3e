"""Column expressions: cleaning, flags, cohorts, tiers and exact rounding."""
