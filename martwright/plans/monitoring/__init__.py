"""Operational monitoring: source freshness and the ingestion run log."""
