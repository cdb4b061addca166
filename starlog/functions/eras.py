"""Eras: named time ranges of a log, each bound optional and open or closed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlog.functions.calendar import epoch_of


@dataclass(frozen=True)
class Era:
    """A named range of event time.

    ``start`` and ``end`` are UTC instants as ISO text (a bare date means
    midnight) or None for no bound. ``start_closed`` and ``end_closed`` say
    whether the bound itself belongs to the era.
    """

    name: str
    start: str | None = None
    end: str | None = None
    start_closed: bool = True
    end_closed: bool = False

    def predicate(self, epoch: Column | str) -> Column:
        """Boolean column: the epoch-second value lies in this era."""
        c = F.col(epoch) if isinstance(epoch, str) else epoch
        cond = F.lit(True)
        if self.start is not None:
            lo = F.lit(epoch_of(self.start))
            cond = cond & ((c >= lo) if self.start_closed else (c > lo))
        if self.end is not None:
            hi = F.lit(epoch_of(self.end))
            cond = cond & ((c <= hi) if self.end_closed else (c < hi))
        return cond


# The rating log's three rating instruments. Rows imported from the older
# five-level instrument lie before 1997-08-01; the native whole-star era runs
# from 1997-09-01 up to and including midnight at the start of 2003-02-18; the
# half-star era follows. August 1997 belongs to no era.
IMPORTED = Era("imported", None, "1997-08-01")
NATIVE = Era("native", "1997-09-01", "2003-02-18 00:00:00", True, True)
HALF_STAR = Era("half_star", "2003-02-18 00:00:00", None, False)
DEFAULT_ERAS = (IMPORTED, NATIVE, HALF_STAR)

# Edges of the 1997 hole in the log, used by the seam checks.
SEAM_BEFORE = "1997-08-01"
SEAM_AFTER = "1997-09-01"


def era_of(epoch: Column | str, eras=DEFAULT_ERAS) -> Column:
    """Name of the first era holding the time, or NULL when none does."""
    expr = None
    for era in eras:
        expr = (F.when if expr is None else expr.when)(era.predicate(epoch), F.lit(era.name))
    return expr if expr is not None else F.lit(None).cast("string")
