"""DataFrame -> DataFrame operators: decoding, filters, windows, timers, folds."""
