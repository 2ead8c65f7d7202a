"""House valuation on Spark: feature preparation, price analysis, tree ensembles and blending."""

__version__ = "0.1.0"
