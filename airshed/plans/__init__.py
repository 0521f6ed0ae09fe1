"""End-to-end jobs and the runnable queries over a folder of input tables."""
