"""Readers and writers for feeds, CSV exports, warehouse tables, the run ledger and databases."""
