"""Star schema analytics: rollups, cohorts, rankings, baskets, identity resolution and estimates."""
