"""The order-dependent step of settling booking requests, run on executors.

This module holds only the per-partition function that ``mapInPandas``
runs. It is registered to be pickled by value, so executors need nothing
but pandas to run it, even when the package is not installed on them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

EVENT_SCHEMA = "request_id long, seats_free boolean, taken array<long>"


def walk_flights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walks time-ordered events of each flight, tracking which of the seats they name are free.

    Event kinds: 0 lists a seat that is free at first, 1 frees seats (an effective cancel), 2 is a booking request
    for the seats ``seat_ids`` with the numbers ``seat_names``. A request succeeds when exactly one seat of each
    number is free at its moment; when it is otherwise valid (``can_take``) it takes these. Emits, per request,
    whether it succeeded and the seats it took.
    """
    flight = None
    free: set[int] = set()
    for pdf in batches:
        out_ids, out_ok, out_taken = [], [], []
        for fid, kind, rid, seat_ids, names, can_take in zip(
            pdf["flight_id"].to_numpy(), pdf["kind"].to_numpy(), pdf["request_id"].to_numpy(),
            pdf["seat_ids"], pdf["seat_names"], pdf["can_take"].to_numpy(), strict=True,
        ):
            if fid != flight:
                flight, free = fid, set()
            if kind < 2:
                free.update(map(int, seat_ids))
                continue
            found = [(name, int(seat)) for seat, name in zip(seat_ids, names, strict=True) if int(seat) in free]
            ok = len(found) == len(set(names)) == len({name for name, _ in found})
            taken = [seat for _, seat in found] if ok and can_take else []
            free.difference_update(taken)
            out_ids.append(int(rid))
            out_ok.append(ok)
            out_taken.append(taken)
        yield pd.DataFrame({
            "request_id": pd.Series(out_ids, dtype="int64"),
            "seats_free": pd.Series(out_ok, dtype="bool"),
            "taken": pd.Series(out_taken, dtype="object"),
        })


cloudpickle.register_pickle_by_value(sys.modules[__name__])
