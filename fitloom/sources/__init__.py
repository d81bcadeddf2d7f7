"""Readers and writers for input tables, CSV and image files, job outputs and training checkpoints."""
