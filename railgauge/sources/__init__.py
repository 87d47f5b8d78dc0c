"""Readers and writers for the input archive, warehouse tables, CSV files and databases."""
