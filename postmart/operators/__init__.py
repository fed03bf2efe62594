"""DataFrame-to-DataFrame operators; none of them performs I/O."""
