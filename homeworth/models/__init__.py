"""Price models: boosted trees, a reweighted single tree and the two ensembles built from them."""
