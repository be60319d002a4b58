"""Statistical models of transit, demand, stock-outs, prices and customers."""
