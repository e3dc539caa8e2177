"""Storage for job output. Writers only ever add files, and every write is idempotent."""
