"""Reading inputs and writing outputs: tables, CSV and JSON Lines files, export lines."""
