"""DataFrame-to-DataFrame operators of the ingest, ring, metrics and status pipelines."""
