"""Query plan helpers shared by operators: snapshots, skew-aware joins, ranking and aggregation."""
