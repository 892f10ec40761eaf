"""Record-table publishing, changelog sinks and the versioned document index."""
