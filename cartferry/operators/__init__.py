"""Domain-independent table operators. Each stays distributed even under heavy key skew."""
