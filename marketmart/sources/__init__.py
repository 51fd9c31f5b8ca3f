"""Sources and sinks: raw tables, landed responses, the name seed, the table store."""
