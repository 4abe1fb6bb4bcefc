"""Reading tables, the raw export and feeds, and the versioned table store."""
