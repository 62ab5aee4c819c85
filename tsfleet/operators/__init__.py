"""DataFrame-in, DataFrame-out operators over many series at once."""
