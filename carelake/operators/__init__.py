"""Generic operators: conforming extracts to specs and writing warehouse tables."""
