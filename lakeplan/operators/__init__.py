"""DataFrame-to-DataFrame operators of the catalog, the design and the data jobs."""
