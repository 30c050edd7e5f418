"""Streaming jobs: window alerts, timer alerts, running counts and folds."""
