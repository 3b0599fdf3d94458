"""Road safety analyses built on the Silver tables."""
