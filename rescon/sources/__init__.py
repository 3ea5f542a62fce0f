"""Reading the landed tables: header file, wide pair lines, narrow CSV lines."""
