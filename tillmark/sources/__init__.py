"""Read inputs, publish results and persist intermediate data on shared storage."""
