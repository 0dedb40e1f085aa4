"""Build a list of refine runs for an external scheduler from a table of notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.notices import FAILED, route_arrivals
from quotelake.runtime.scratch import materialize
from quotelake.sources.lake import Lake


def plan_refine_runs(
    notifications: DataFrame, lake: Lake, **overrides: str | int
) -> DataFrame:
    """Return each record's outcome and refine arguments. ``overrides`` go to ``route_arrivals``.

    Failed records are written to the lake's ``quarantine/records`` with their raw text and error.
    """
    routed = materialize(route_arrivals(notifications, **overrides), "routed")
    failed = routed.filter(F.col("outcome") == FAILED)
    lake.quarantine(
        "records", failed.select("notice_id", "record_index", "error", "record")
    )
    return routed.drop("received_at", "dt", "error", "record")
