"""DataFrame transformations for cleaning, profiling, encoding and splitting."""
