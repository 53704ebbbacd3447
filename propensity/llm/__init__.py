"""Jobs that prepare large text, page and vector tables as training data."""
