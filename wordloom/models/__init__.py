"""Models trained on word statistics and stored as tables."""
