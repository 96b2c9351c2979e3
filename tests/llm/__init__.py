"""Tests for the corpus operators. All texts, including the abusive and corrupted samples, are synthetic."""
