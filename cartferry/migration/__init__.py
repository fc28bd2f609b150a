"""Jobs that load the new shop's tables: in full, per table, by id range, from files or between databases."""
