"""DataFrame transformations that build the warehouse, from raw sources to the star schema."""
