"""Declared schemas, table loading, ingestion and the principal-to-tenant mapping table."""
