"""DataFrame operators: statistics, lateness, documents and topic bookkeeping."""
