"""DataFrame-to-DataFrame analytics over daily rows, readings and exports."""
