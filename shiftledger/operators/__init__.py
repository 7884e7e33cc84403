"""DataFrame transformations. They never modify tables or depend on the current time."""
