"""Domain-agnostic DataFrame operators: graph traversals, ordered scans and joins."""
