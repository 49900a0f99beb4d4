"""Writers for result folders and tables."""
