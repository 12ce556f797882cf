"""Reading stored tables and landed documents; writing and publishing tables."""
