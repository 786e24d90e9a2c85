"""Sources and sinks: raw tables, CSV extracts, the price API, warehouse writers."""
