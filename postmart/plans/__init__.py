"""Multi-step jobs that read state, write new table versions and return results."""
