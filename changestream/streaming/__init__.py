"""The statistics and the document indexer as Structured Streaming queries."""
