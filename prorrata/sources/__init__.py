"""Read tables and input files, and publish results."""
