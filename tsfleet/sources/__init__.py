"""Sources and sinks: declared schemas, readers and writers."""
