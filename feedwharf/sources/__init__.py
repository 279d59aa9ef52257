"""Readers and writers for raw objects, archives, delimited files, manifests, Parquet tables, the catalog and state."""
