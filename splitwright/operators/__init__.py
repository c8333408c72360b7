"""DataFrame -> DataFrame operators: ranking, quotas, splits, folds, clients, preparation, reports."""
