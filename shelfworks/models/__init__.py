"""Machine learning models. Each trains on rows before a cutoff date and scores held-out rows."""
