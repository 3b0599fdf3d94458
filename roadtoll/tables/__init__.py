"""DataFrame transformations that build each warehouse table."""
