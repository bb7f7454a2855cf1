"""Column expressions: periods, tenant tiers, statement weights and labels."""
