"""Main content extraction for web pages. The operator is defined in `extraction`."""
