"""General-purpose DataFrame operators that remain exact and parallel under key skew."""
