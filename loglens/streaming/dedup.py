"""Each shipped line once, however often and however late it is delivered, from Spark's own state store."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Lines of a file that share one entry of the state: one bit each.
BLOCK_LINES = 1 << 13
NEW_LINES = "file_id long, line_no long, host string, value string, received_at timestamp_ntz"


def only_new(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Lines of one block of a file that no earlier batch had, each at its earliest arrival in this one."""
    lines = None
    for frame in frames:
        lines = frame if lines is None else pd.concat([lines, frame])
        lines = lines.sort_values("received_at", kind="stable")
        lines["host"] = lines.groupby("line_no")["host"].transform("first")  # the first that is known
        lines = lines.drop_duplicates("line_no")
    stored = np.frombuffer(state.get[0], dtype=np.uint8) if state.exists else np.zeros(BLOCK_LINES // 8, dtype=np.uint8)
    seen, place = np.unpackbits(stored), lines["line_no"].to_numpy() % BLOCK_LINES
    new = seen[place] == 0
    seen[place] = 1
    state.update((np.packbits(seen).tobytes(),))
    yield lines.loc[new, ["file_id", "line_no", "host", "value", "received_at"]]


def first_deliveries(lines: DataFrame) -> DataFrame:
    """The stream ``lines`` without repeated deliveries. The lines seen so far are kept in the query's checkpoint."""
    blocks = lines.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES)).groupBy("file_id", "block")
    return blocks.applyInPandasWithState(only_new, NEW_LINES, "seen binary", "append", GroupStateTimeout.NoTimeout)
