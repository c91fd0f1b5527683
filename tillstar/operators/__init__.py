"""DataFrame transformations for cleaning, deriving columns, assigning keys and merging rows."""
