"""Model dependencies and the jobs that keep a persisted warehouse up to date."""
