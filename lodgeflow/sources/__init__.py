"""Sources and sinks: stored input tables, CSV drops, files and JDBC."""
