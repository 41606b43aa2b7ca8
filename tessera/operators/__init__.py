"""DataFrame-to-DataFrame operators: cleaning, relational, windows,
similarity, graph, text and partition operators."""
