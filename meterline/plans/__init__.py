"""End-to-end jobs: reports, checks, insights and stored per-statement costs."""
