"""Migration definitions: target table schemas, legacy row filters and column mappings."""
