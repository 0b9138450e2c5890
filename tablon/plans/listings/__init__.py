"""Extract, load and audit holiday listings."""
