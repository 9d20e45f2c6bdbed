"""DataFrame-to-DataFrame operators. None of them modifies a warehouse table."""
