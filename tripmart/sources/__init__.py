"""Readers for raw deliveries, lookup tables, catalog tables and the trip feed."""
