"""Reading the case tables and writing warehouse tables, extracts and snapshots."""
