"""Pipeline jobs. Each takes DataFrames and storage locations, and composes operators, sources and sinks."""
