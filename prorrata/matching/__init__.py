"""Entity resolution and fuzzy matching for records without a shared join key."""
