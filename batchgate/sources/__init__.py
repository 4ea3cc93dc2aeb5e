"""Reading batch tables, batch folders and the published store."""
