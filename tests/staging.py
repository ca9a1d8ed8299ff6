"""Source folders whose fact tables arrive in several files, for stream and refresh tests.

``StagedSource`` copies the raw tables of a folder into a new one.  The chosen
fact table becomes a folder of Parquet files, one per arrival slice (rows
sorted by ``ingested_at`` and cut into equal slices).  Slices are released one
at a time, each with a later modification time, so a file stream sees them in
arrival order.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

RAW_TABLES = ("dim_guest", "dim_ticket", "dim_attraction", "fact_visits", "fact_purchases", "fact_ride_events")


class StagedSource:
    def __init__(self, source_dir: str, table: str, slices: int, root: str | None = None):
        self.dir = tempfile.mkdtemp(prefix="staged-", dir=root)
        self.table = table
        for name in RAW_TABLES:
            if name != table:
                pq.write_table(pq.read_table(f"{source_dir}/{name}.parquet"), f"{self.dir}/{name}.parquet")
        rows = pq.read_table(f"{source_dir}/{table}.parquet")
        rows = rows.take(pc.sort_indices(rows, sort_keys=[("ingested_at", "ascending")]))
        step = -(-rows.num_rows // slices)
        self._slices = [rows.slice(i * step, step) for i in range(slices)]
        self.released = 0
        os.makedirs(f"{self.dir}/{table}.parquet")

    @property
    def slices(self) -> int:
        return len(self._slices)

    def release(self, count: int = 1) -> None:
        """Add the next ``count`` arrival slices as new files."""
        for _ in range(count):
            i = self.released
            path = f"{self.dir}/{self.table}.parquet/part-{i:05d}.parquet"
            pq.write_table(self._slices[i], path)
            stamp = 1_700_000_000 + 60 * i
            os.utime(path, (stamp, stamp))
            self.released += 1

    def release_all(self) -> None:
        self.release(self.slices - self.released)
