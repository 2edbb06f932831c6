"""Reusable DataFrame operators: interval sweeps, binned range joins, genome order."""
