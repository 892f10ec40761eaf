-- An existing index is left as it is.
SELECT id, source, src_partition, src_offset FROM index_docs
