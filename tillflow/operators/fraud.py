"""Rule-based flags for suspicious transactions, per record, batch or stream.

Each rule is a column predicate, so the detector is stateless and runs on a
stream as records arrive. Thresholds are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fraud_flags(
    decoded: DataFrame,
    high_amount: float = 1000.0,
    max_quantity: int = 100,
    max_delay_hours: float = 24.0,
    max_lead_minutes: float = 5.0,
) -> DataFrame:
    """Records with at least one reason for review, and the list of reasons.

    ``decoded`` carries the bus time as ``bus_timestamp``. Rules: amount above
    ``high_amount``; negative amount (refund); quantity not positive or above
    ``max_quantity``; amount or event time unreadable; event time more than
    ``max_delay_hours`` behind or ``max_lead_minutes`` ahead of the bus time.
    """
    a, q, t, bus = F.col("amount"), F.col("quantity"), F.col("timestamp"), F.col("bus_timestamp")
    delay_s = (F.unix_micros(bus) - F.unix_micros(t)) / F.lit(1e6)
    rules = [
        ("high_amount", (a > high_amount) & ~F.isnan(a)),
        ("refund", a < 0),
        ("bad_quantity", (q <= 0) | (q > max_quantity)),
        ("unreadable_amount", a.isNull() | F.isnan(a)),
        ("unreadable_time", t.isNull()),
        ("very_late", delay_s > max_delay_hours * 3600),
        ("ahead_of_send", delay_s < -max_lead_minutes * 60),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    flagged = decoded.select("*", reasons.alias("reasons"))
    return flagged.where(F.size("reasons") > 0).select(
        "partition",
        "offset",
        "transaction_id",
        "user_id",
        "amount",
        "quantity",
        "timestamp",
        "bus_timestamp",
        "reasons",
    )
