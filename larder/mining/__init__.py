"""Market basket analysis: pairs, itemsets, sequences, the product graph and similarity search."""
