"""Activity buckets: users grouped by how many rows they wrote."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket labels and their lower edges in rows per user. The first label names
# the service's 20-rating minimum for new accounts, but every user under 50
# rows falls in it.
ACTIVITY_EDGES = (50, 200, 1000)
ACTIVITY_LABELS = ("a: 20-49", "b: 50-199", "c: 200-999", "d: 1000+")


def activity_bucket(
    n: Column | str, edges=ACTIVITY_EDGES, labels=ACTIVITY_LABELS
) -> Column:
    """Label of the bucket holding a row count: below edges[0] is labels[0]."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    c = F.col(n) if isinstance(n, str) else n
    expr = F.when(c < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
