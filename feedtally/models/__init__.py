"""Models trained on posts and events."""
