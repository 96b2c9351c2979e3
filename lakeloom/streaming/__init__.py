"""Run Structured Streaming jobs that keep tables up to date, and record their run history."""
