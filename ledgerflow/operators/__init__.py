"""DataFrame-to-DataFrame operators: classification, masks, training set, reports."""
