"""Sources and sinks: the landing zone, the processed zone and the warehouse table."""
