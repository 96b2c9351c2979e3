"""Customer pipelines: change data capture (CDC), replication, version history and the customer dimension."""
