"""Purchase bursts: users who buy unusually often in a short time, flagged as it happens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FLAG = "user_id string, transaction_id string, sent_at timestamp"
# Users are handled in groups, as a call for each of millions of users costs more than its work.
GROUPS = 1024
PURCHASES = pa.schema(
    {"user_id": pa.string(), "transaction_id": pa.string(), "sent": pa.int64(), "flagged": pa.bool_()}
)


def _pack(purchases: pd.DataFrame) -> bytes:
    """Purchases as one value of the state."""
    return pa.RecordBatch.from_pandas(purchases, PURCHASES, preserve_index=False).serialize().to_pybytes()


def _unpack(packed: bytes) -> pd.DataFrame:
    return pa.ipc.read_record_batch(pa.py_buffer(packed), PURCHASES).to_pandas()


def _in_burst(purchases: pd.DataFrame, count: int, span: int) -> np.ndarray:
    """Whether each purchase is at least its user's ``count``-th within ``span``; sorted by user and time."""
    user, sent = purchases["user"].to_numpy(), purchases["sent"].to_numpy()
    ends = np.flatnonzero(np.r_[(user[1:] != user[:-1]) | (sent[1:] != sent[:-1]), True])
    # Purchases of the same moment count for each other.
    first = ends[np.searchsorted(ends, np.arange(len(sent)))] - count + 1
    enough, first = first >= 0, np.maximum(first, 0)
    return enough & (user[first] == user) & (sent[first] >= sent - span)


def purchase_bursts(decoded: DataFrame, count: int = 5, minutes: int = 10, delay: str = "10 minutes") -> DataFrame:
    """Every purchase that is at least the user's ``count``-th within ``minutes``, itself included.

    ``decoded`` is a stream with ``bus_timestamp``, the send time that all limits refer to.
    Records without user or transaction id are left out, and a transaction sent again
    counts once. Records up to ``delay`` late count like any other and may flag purchases
    that came before them. A user's purchases leave the state once no later one can
    reach them; a group of users without any leaves it altogether.
    """
    span = minutes * 60_000_000

    def flag(
        group: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        new = pd.concat(batches).sort_values(["sent", "partition", "offset"])
        new = new[["user_id", "transaction_id", "sent"]].assign(flagged=False)
        known = [_unpack(state.get[0])] if state.exists else []
        # What the state holds comes first, so it stays when a transaction is sent again.
        found = pd.concat([*known, new]).drop_duplicates(["user_id", "transaction_id"])
        found["user"] = pd.factorize(found["user_id"])[0]
        found = found.sort_values(["user", "sent"], kind="stable")
        burst = _in_burst(found, count, span) & ~found["flagged"].to_numpy()
        flags = found.loc[burst, ["user_id", "transaction_id"]]
        yield flags.assign(sent_at=pd.to_datetime(found["sent"][burst], unit="us"))
        found["flagged"] |= burst
        watermark = state.getCurrentWatermarkMs()
        state.update((_pack(found[found["sent"] >= watermark * 1000 - span]),))
        # After this time nothing in the state can count with a new purchase.
        state.setTimeoutTimestamp(max(int(found["sent"].max() + span) // 1000, watermark) + 1)

    known = decoded.where(F.col("user_id").isNotNull() & F.col("transaction_id").isNotNull())
    slim = known.withWatermark("bus_timestamp", delay).select(
        F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)).alias("group"),
        F.unix_micros("bus_timestamp").alias("sent"),
        "user_id", "transaction_id", "partition", "offset", "bus_timestamp",
    )
    return slim.groupBy("group").applyInPandasWithState(
        flag, FLAG, "purchases binary", "append", GroupStateTimeout.EventTimeTimeout
    )
