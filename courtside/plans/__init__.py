"""End-to-end jobs composed from the operators: batch loads, replication, report upkeep."""
