"""DataFrame-to-DataFrame transformations for keyed data."""
