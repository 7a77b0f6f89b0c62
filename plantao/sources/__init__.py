"""Sources and sinks: reading landed inputs and stored tables, writing snapshots."""
