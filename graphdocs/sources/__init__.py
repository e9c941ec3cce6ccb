"""Sources and sinks: line readers with fixed schemas, snapshot and bulk-file writers."""
