"""Feed and star schema definitions, from which every job derives its columns."""
