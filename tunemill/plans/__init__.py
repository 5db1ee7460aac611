"""End-to-end jobs that orchestrate the catalogue and warehouse steps."""
