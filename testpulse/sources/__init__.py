"""Table schemas, readers, the registry store and the day loaders."""
