"""Output sinks: the day-partitioned lake, folders, connectors and keyed tables."""
