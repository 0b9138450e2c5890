"""Source tables and the initial transformations that turn them into clean, typed rows."""
