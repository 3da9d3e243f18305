"""Writers for bulk endpoints, CSV extracts and stored tables."""
