"""DataFrame-to-DataFrame transformations of the warehouse."""
