"""Readers turning raw tables and files into typed DataFrames."""
