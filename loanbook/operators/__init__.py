"""DataFrame-to-DataFrame operators of the loan analytics engine."""
