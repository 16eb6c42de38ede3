"""Location analytics on Spark.

Turns raw place, listing, review and business-profile tables into cleaned staging tables, one record per
location with a 0-100 health score, review and listing fact tables, brand and state summaries, data-quality
reports and incremental and streaming variants of the same measures. Every step is a DataFrame function built
from Spark's own operators, so Catalyst plans it and the work spreads over the cluster.
"""

from placepulse.functions.clock import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
