"""Approximate nearest neighbour search by inner product, using greedy search over an NN-descent graph."""
