"""Execution decisions that Catalyst leaves to the job: broadcasting, reusing results and running jobs concurrently."""
