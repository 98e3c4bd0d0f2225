"""Column expressions: click codec, time buckets, safe arithmetic, checks."""
