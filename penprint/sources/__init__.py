"""I/O for typed tables, CSV exports, output tables and the shared working directory."""
