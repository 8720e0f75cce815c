"""Sources and sinks: input tables, the JSON landing zone and stored tables."""
