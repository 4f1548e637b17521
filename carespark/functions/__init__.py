"""Column-level helpers: collections, references, codings, SQL functions."""
