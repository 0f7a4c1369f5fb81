"""DataFrame-to-DataFrame operators: parsing, profiling, memberships, k-means."""
