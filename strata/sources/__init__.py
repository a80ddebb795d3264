"""Sources and sinks: raw tables, delimited feed files and warehouse layers."""
