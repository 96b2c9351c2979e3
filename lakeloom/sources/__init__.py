"""Readers for landing files and input tables, and table storage for results."""
