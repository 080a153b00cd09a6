"""DataFrame operators: layers, features, splits, training, scoring, registry."""
