"""Jobs that persist state to storage: full runs, ingestion and incremental maintenance."""
