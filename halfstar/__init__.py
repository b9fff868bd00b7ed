"""Halfstar: profile movie ratings and fit, tune and serve rating models on Spark."""

__version__ = "0.1.0"
