"""Collocation extraction over yearly n-gram counts, on Spark.

Finds, for every decade, the word pairs whose frequency departs most from
chance by Dunning's log-likelihood ratio.  See README.md for the jobs.
"""

__version__ = "0.1.0"
