"""Rate time series analytics. These operate on valid days, meaning days whose current rate is positive."""
