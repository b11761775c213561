"""Models trained on the feed."""
