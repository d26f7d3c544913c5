"""Writers: delimited files, keyed upsert tables and documents, topic messages, positional inserts."""
