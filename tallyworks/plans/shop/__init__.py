"""Shop pipelines: product catalog, purchase request processing and sales reports."""
