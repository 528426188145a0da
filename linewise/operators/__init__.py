"""DataFrame operators: record parsers, keyed aggregates, row generators, generic row filters and
connected components."""
