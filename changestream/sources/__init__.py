"""Record tables in batch and streaming form, and captured event-stream feeds."""
