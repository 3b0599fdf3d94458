"""Custom exceptions raised by pipeline jobs."""


class SchemaError(ValueError):
    """A table's columns or types do not match its declared schema."""


class IntegrityError(RuntimeError):
    """Written rows failed validation and were not published."""


class RefreshError(RuntimeError):
    """A mart refresh failed, leaving its previous data in place."""


class ConcurrentUpdateError(RuntimeError):
    """Another job committed to the same layer first."""


class RebuildNeededError(RuntimeError):
    """An upstream change cannot be applied incrementally, so the layer needs a full rebuild."""
