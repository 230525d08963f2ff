"""Turn repeated full snapshots of a register into a tested star schema on Spark."""
