"""Reading the typed tables and raw exports, and writing stores and exports."""
