"""Readers for input tables and site files, and writers for output tables and documents."""
