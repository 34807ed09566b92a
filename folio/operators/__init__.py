"""DataFrame-to-DataFrame operators: prices, snapshot, positions, history, pricing, checks."""
