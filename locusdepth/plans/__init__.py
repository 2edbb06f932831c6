"""The analyses: compositions of sources and operators into result tables."""
