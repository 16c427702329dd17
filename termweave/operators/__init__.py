"""Domain-neutral relational building blocks used by the jobs.

- ``assign_ids``: dense surrogate keys above a start value, without a shuffle or a sort.
- ``first_per_key`` / ``unique_lookup``: one winner per key and unique-or-nothing lookups, both as
  map-side-combinable aggregations so a hot key never lands whole on one task.
- ``update_from``: keyed update of a table by a change set.
- ``unpivot_entries``: one wide dump row to its term, definition and abbreviation rows.
- ``bounded_broadcast``: broadcast a side only when its measured size is under a limit.
"""

from termweave.operators.keys import assign_ids, first_per_key, max_id, unique_lookup
from termweave.operators.joins import bounded_broadcast
from termweave.operators.update import update_from

__all__ = [
    "assign_ids",
    "first_per_key",
    "max_id",
    "unique_lookup",
    "bounded_broadcast",
    "update_from",
]
