"""DataFrame-to-DataFrame transformations, independent of storage location."""
