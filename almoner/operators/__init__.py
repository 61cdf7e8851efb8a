"""General-purpose distributed operators that Spark does not provide. They contain no donor-specific logic."""
