"""Single-pass greedy matching over the sorted edges of connected components; see ``pairing``.

Each equivalence class is identified by its first id, the ``head``. A component's rows start with
the members of multi-member classes, ordered by ``id``. The left classes follow, ordered by
descending ``weight`` and then by head, each with its candidate right classes in ``options``.
Only members are held in memory; edges are streamed.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa

_BATCH_SIZE = 256


def link_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches of (left_id, right_id, weight) links for all components in a partition."""
    rows = (
        row
        for batch in batches
        for offset in range(0, batch.num_rows, _BATCH_SIZE)
        for row in batch.slice(offset, _BATCH_SIZE).to_pylist()
    )
    links = (
        link
        for _, group in groupby(rows, itemgetter("cluster"))
        for link in _iter_greedy_links(group)
    )
    while chunk := list(islice(links, _BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _iter_greedy_links(rows: Iterator[dict]) -> Iterator[dict]:
    next_member, last_member, heap = {}, {}, []
    # Next unmatched id of each class that already has a link, or None if the class is exhausted.
    next_left, next_right = {}, {}

    def enqueue(head: int, options: list[int]) -> None:
        if (left_id := next_left.get(head, head)) is not None:
            heapq.heappush(heap, (left_id, head, options))

    def emit_links(before_id: float, weight: object) -> Iterator[dict]:
        while heap and heap[0][0] < before_id:
            left_id, head, options = heapq.heappop(heap)
            available = [
                (next_id, option)
                for option in options
                if (next_id := next_right.get(option, option)) is not None
            ]
            if available:
                right_id, right_head = min(available)
                yield {"left_id": left_id, "right_id": right_id, "weight": weight}
                next_left[head] = next_member.get((True, left_id))
                next_right[right_head] = next_member.get((False, right_id))
                enqueue(head, options)

    for weight, weight_group in groupby(rows, itemgetter("weight")):
        for row in weight_group:
            if row["options"] is None:
                class_key = row["is_left"], row["head"]
                if class_key in last_member:
                    next_member[row["is_left"], last_member[class_key]] = row["id"]
                last_member[class_key] = row["id"]
            else:
                yield from emit_links(row["head"], weight)
                enqueue(row["head"], row["options"])
        yield from emit_links(math.inf, weight)
