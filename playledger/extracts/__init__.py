"""CSV extracts from other sites, stored as one row per record together with its file's header line."""
