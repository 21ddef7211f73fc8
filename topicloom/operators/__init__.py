"""DataFrame transformations for corpus preparation, features, training, scoring and reports."""
