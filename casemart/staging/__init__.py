"""Row-level transformations of the raw extract: cleaning and deriving regions, keys and measures."""
