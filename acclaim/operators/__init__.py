"""DataFrame operators, from review text to product features and evaluation metrics."""
