"""Multi-level all-to-all shuffle that moves many small records in few shuffled rows.

With one row per sender and destination, rows would shrink to single records as the corpus grows. Records are instead
serialized into bundles and routed through enough intermediate shuffle levels to bound the fan-out at each level.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.arrays import find_run_starts, iter_runs

BUNDLE_SCHEMA = pa.schema(
    {"address": pa.int64(), "senders": pa.int64(), "bundle": pa.binary()}
)


@dataclass(frozen=True)
class Post:
    """Routes records from senders to destination addresses, both numbered from 0.

    ``parcels`` is the record schema. Its first column is the destination address.
    """

    parcels: pa.Schema
    n_levels: int
    fan_out: int

    @classmethod
    def between(cls, schema: pa.Schema, n_addresses: int, max_fan_out: int) -> "Post":
        """Create a router for ``n_addresses`` senders and destinations, minimizing levels first and then fan-out."""
        n_levels = next(n for n in count(1) if max_fan_out**n >= n_addresses)
        return cls(
            schema, n_levels, next(n for n in count(1) if n**n_levels >= n_addresses)
        )

    def send(self, records: pa.Table, sender_id: int) -> pa.Table:
        """Serialize one sender's records into ``BUNDLE_SCHEMA`` rows."""
        return self._bundled(records, sender_id, self.n_levels - 1)

    def deliver(self, bundles: DataFrame) -> DataFrame:
        """Shuffle bundles level by level until each has a single destination ``address``.

        Each intermediate group receives about as much data as one sender produces.
        """
        for level in reversed(range(self.n_levels - 1)):
            bundles = self._relay(bundles, level)
        return bundles

    def open(self, bundles: pa.Table) -> pa.Table:
        """Deserialize bundles into a table of records."""
        batches = (
            pa.ipc.read_record_batch(bundle.as_buffer(), self.parcels)
            for bundle in bundles["bundle"]
        )
        return pa.Table.from_batches(batches, self.parcels).combine_chunks()

    def _relay(self, bundles: DataFrame, level: int) -> DataFrame:
        return bundles.groupBy("address", "senders").applyInArrow(
            lambda group: self._bundled(
                self.open(group), group["senders"][0].as_py(), level
            ),
            from_arrow_schema(BUNDLE_SCHEMA),
        )

    def _bundled(self, records: pa.Table, sender_group: int, level: int) -> pa.Table:
        sorted_records = records.take(
            np.argsort(records[0].to_numpy(), kind="stable")
        ).combine_chunks()
        bucket_ids = sorted_records[0].to_numpy() // self.fan_out**level
        bundles = [
            sorted_records[start:stop].to_batches()[0].serialize().to_pybytes()
            for start, stop in iter_runs(bucket_ids)
        ]
        return pa.table(
            [
                bucket_ids[find_run_starts(bucket_ids)],
                len(bundles) * [sender_group // self.fan_out],
                bundles,
            ],
            BUNDLE_SCHEMA,
        )
