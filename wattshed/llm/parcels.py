"""Batched shuffles for large numbers of small records.

Some operators shuffle one record per word or byte of the corpus. Spark's per-row overhead would far exceed the
size of the data, so records are packed into binary batches called parcels. Spark partitions, shuffles and
recovers parcels like any other rows.

Each sender's output size is fixed while the number of receivers grows with the corpus, so a direct shuffle
would end up with only one or two records per parcel. With more than ``FAN_OUT`` receivers, parcels are routed
through intermediate hubs, each of which repacks records from many senders for a subset of the receivers. Each
hop then splits a full batch across at most ``FAN_OUT`` destinations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    flatten_lists,
    to_list_column,
    mix64,
    run_bounds,
)

# A parcel holds one or more payloads, each containing the bytes for one (sender, receiver) pair.
PARCEL_SCHEMA = "address long, receivers array<long>, senders array<long>, sizes array<long>, records binary"
# Target number of records per shuffle address, which determines how many addresses keys are partitioned across.
RECORDS_PER_ADDRESS = 1 << 20
FAN_OUT = 512


@dataclass(frozen=True)
class ShuffleRoute:
    """A routing plan for a shuffle, given the number of ``receivers`` and the estimated number of ``records``."""

    receivers: int
    records: float

    @property
    def hubs(self) -> list[int | None]:
        """The number of destination hubs for each hop, with None for the final hop to the receivers."""
        num_hops = math.ceil(math.log(max(self.receivers, 2), FAN_OUT))
        return [
            *(
                math.ceil(self.receivers ** (1 / num_hops)) ** hop
                for hop in range(1, num_hops)
            ),
            None,
        ]

    def pack(self, records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
        """Pack records into parcels for the first hop. The records must be sorted by receiver."""
        bounds = run_bounds(receivers)
        payloads = to_binary_column(
            np.ascontiguousarray(records).view(np.uint8), bounds * records.itemsize
        )
        return _pack_parcels(
            receivers[bounds[:-1]].astype(np.int64),
            np.full(len(payloads), sender),
            payloads,
            self.hubs[0],
        )

    def delivered(self, parcels: DataFrame) -> DataFrame:
        """Route parcels through the hubs until ``address`` is the receiver. Hub keys are salted for parallelism."""

        def forward_parcels(
            df: DataFrame, num_hubs: int, next_num_hubs: int | None
        ) -> DataFrame:
            salt = F.pmod(
                F.xxhash64("senders"), F.lit(address_count(self.records / num_hubs))
            )
            grouped = df.withColumn("lane", salt).groupBy("address", "lane")
            return grouped.applyInArrow(
                lambda group: _pack_parcels(*_unpack_payloads(group), next_num_hubs),
                PARCEL_SCHEMA,
            )

        for num_hubs, next_num_hubs in zip(self.hubs, self.hubs[1:]):
            parcels = forward_parcels(parcels, num_hubs, next_num_hubs)
        return parcels


DIRECT_ROUTE = ShuffleRoute(1, 0)


def address_count(records: float) -> int:
    """Return the number of shuffle addresses needed for the given record count."""
    return int(records // RECORDS_PER_ADDRESS) + 1


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array of the given dtype from one array per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def unpack_records(parcels: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack one receiver's parcels, returning the records sorted by sender and the sender of each record."""
    _, senders, payloads = _unpack_payloads(parcels)
    order = np.argsort(senders)
    data, bounds = flatten_bytes(payloads.take(order))
    return data.view(dtype), np.repeat(
        senders[order], np.diff(bounds) // dtype.itemsize
    )


def _unpack_payloads(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    receivers, senders, sizes = (
        flatten_lists(parcels[name])[0] for name in ("receivers", "senders", "sizes")
    )
    return (
        receivers,
        senders,
        to_binary_column(
            flatten_bytes(parcels["records"])[0], lengths_to_bounds(sizes)
        ),
    )


def _pack_parcels(
    receivers: np.ndarray, senders: np.ndarray, payloads: pa.Array, num_hubs: int | None
) -> pa.Table:
    """Pack payloads into one parcel per address, sorting them so that a retried task produces identical parcels."""
    addresses = (
        (mix64(receivers) % np.uint64(num_hubs)).view(np.int64)
        if num_hubs
        else receivers
    )
    order = np.lexsort((senders, receivers, addresses))
    (data, offsets), bounds = flatten_bytes(payloads.take(order)), run_bounds(
        addresses[order]
    )
    metadata = {
        "receivers": receivers[order],
        "senders": senders[order],
        "sizes": np.diff(offsets),
    }
    columns = {"address": addresses[order[bounds[:-1]]]} | {
        name: to_list_column(v, bounds) for name, v in metadata.items()
    }
    return pa.table(columns | {"records": to_binary_column(data, offsets[bounds])})
