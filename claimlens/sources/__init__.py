"""Sources and sinks: input tables, delimited extracts, CSV exports, table
definitions and writes of declared tables and views."""
