"""Read-only analyses of the feed, the layers and the run log."""
