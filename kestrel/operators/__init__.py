"""Reusable DataFrame operators: ranking, event-time windows, interval joins, sequential folds."""
