"""Models trained on the feeds: injuries, locations, camera violation counts and camera effects."""
