-- Every record of the keyed topic.
SELECT key, value, "partition", "offset" FROM keyed_messages
