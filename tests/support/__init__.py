"""Test helpers: synthetic tables, a reference implementation of the jobs, and comparison utilities."""
