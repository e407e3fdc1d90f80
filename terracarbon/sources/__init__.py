"""Raw-table schemas and readers, and the writers for published tables."""
