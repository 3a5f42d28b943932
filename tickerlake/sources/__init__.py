"""Sources and sinks: the raw zone, keyed messages and the processed lake."""
