"""End-to-end jobs that read input files and publish tables."""
