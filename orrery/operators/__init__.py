"""Table-level operators: nearest-centroid search, k-means, label propagation, sketches."""
