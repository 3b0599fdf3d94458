"""DataFrame operators that Spark lacks, written so that no key or group has to fit in one task."""
