"""DataFrame operators: cleaning, rolling indicators, quote assembly, monitoring."""
