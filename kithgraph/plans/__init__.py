"""Query patterns for skew handling and fault tolerance: scratch tables, salted joins, top-k and running aggregates."""
