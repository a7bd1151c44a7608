"""I/O for raw exports, CSV files and stored tables, including catalog registration."""
