"""Pre-load and post-load data quality checks. They report issues but never drop or modify rows."""
