"""Jobs and named queries over a folder of raw tables."""
