"""Data sources and sinks: logs, warehouse tables, files and a relational database."""
