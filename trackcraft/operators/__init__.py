"""DataFrame -> DataFrame operators over point tables."""
