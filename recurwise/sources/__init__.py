"""Reading source tables and writing warehouse tables."""
