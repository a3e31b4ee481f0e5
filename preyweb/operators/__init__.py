"""DataFrame transformations, independent of input paths and published output files."""
