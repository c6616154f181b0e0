"""Storage layer: the versioned table store and the shared scratch folder."""
