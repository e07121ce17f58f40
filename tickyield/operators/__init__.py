"""DataFrame building blocks: swap valuation, time buckets, and skew-safe joins, ordering, ranks and graphs."""
