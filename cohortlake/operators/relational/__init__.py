"""General-purpose relational operators that handle data skew."""
