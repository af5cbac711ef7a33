"""Sources and sinks: raw tables, JSON landing files, bronze, silver and gold tables."""
