"""Readers and writers for input tables, CSV deliveries, archives, stored tables and databases."""
