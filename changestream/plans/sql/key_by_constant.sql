-- Every record re-keyed to the constant key of the global count.
SELECT "partition", "offset", 'key-to-group' AS key, "timestamp" FROM change_records
