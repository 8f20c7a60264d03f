"""Domain-independent DataFrame operators, all designed to handle data skew."""
