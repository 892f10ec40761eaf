"""Ready-made batch and streaming jobs over a folder of tables, and reference SQL."""
