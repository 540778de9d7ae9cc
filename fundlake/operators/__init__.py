"""DataFrame-to-DataFrame transformations, independent of paths and output folders."""
