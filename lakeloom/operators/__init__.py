"""Reusable, domain-agnostic operators that take their keys and rules as arguments."""
