"""Source table schemas and readers for the supported input formats."""
