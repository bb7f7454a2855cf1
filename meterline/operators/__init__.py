"""Reusable DataFrame operators: pricing, snapshots, allocation, tenants and ranking."""
