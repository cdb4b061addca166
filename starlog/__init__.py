"""starlog: audit and analyse large rating logs with Spark.

A rating log is a table of who scored what and when. The library loads the
raw exports into typed tables, profiles values and volume over time, checks
the data's documented contracts, finds seams in the log's history and
computes rankings, cohort summaries and era comparisons at an explicit grain
and minimum sample size.

Every operator is a plain function from DataFrames to a lazy DataFrame built
from Spark built-ins, so Catalyst plans the whole query and nothing runs until
the caller's action.
"""

__version__ = "0.1.0"
