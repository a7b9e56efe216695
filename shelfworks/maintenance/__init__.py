"""Updates, deletes and upserts. Each writes a new snapshot and leaves the old table readable."""
