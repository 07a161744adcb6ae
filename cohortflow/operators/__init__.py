"""DataFrame-to-DataFrame operators: privacy, stays, features, model, metrics, scoring."""
