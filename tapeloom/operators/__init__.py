"""DataFrame operators that handle data skew, where one symbol holds much of the data."""
