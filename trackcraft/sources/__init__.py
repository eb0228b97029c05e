"""Reading recordings and point tables, and writing the published tables."""
