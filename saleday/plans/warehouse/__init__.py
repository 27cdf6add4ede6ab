"""Maintain the report's warehouse tables: ingestion, upserts, aggregates and price history."""
