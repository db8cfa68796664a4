"""DataFrame operators: profile, clean, join, aggregate, reshape, order, window, chart data, user functions."""
