"""End-to-end jobs composed from the operators with ``DataFrame.transform``-style chaining."""
