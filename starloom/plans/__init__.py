"""Declarative plans: tenants, dimension and fact specs, seeds, load jobs and reports."""
