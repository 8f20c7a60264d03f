"""Load a month that is delivered in multiple chunks.

Each chunk is validated and stored on arrival. Its index is committed in the same write as its
facts, so the fact table itself tracks the month's progress, even after an interruption.
"""

from tripstar.months import Month
from tripstar.plans.load import (
    LoadOptions,
    LoadResult,
    Status,
    wall_clock,
    write_months,
)
from tripstar.plans.warehouse import Warehouse
from tripstar.sources.landing import Landing


def load_chunk(
    warehouse: Warehouse,
    landing: Landing,
    month: Month,
    chunk_index: int,
    is_last: bool,
    options: LoadOptions = LoadOptions(wall_clock),
) -> LoadResult:
    """Load a month's trips from ``landing`` as the chunk at the zero-based ``chunk_index``.

    Chunk 0 overwrites any data an interrupted load left for the month, later chunks append, and the
    last records the month in the ledger. A chunk fails without changes if it has unstorable rows or
    an earlier chunk is missing. Stored chunks are skipped. To restart a month, withdraw it first.
    """
    if chunk_index < 0 or options.reload:
        raise ValueError(
            "pieces count from 0, and only a pending month can be loaded in pieces"
        )
    if loaded_at := warehouse.ledger().get(month):
        return LoadResult(month, Status.SKIPPED, loaded_at)
    expected_index = warehouse.pieces_stored(month)
    if chunk_index > expected_index:
        return LoadResult(
            month, Status.FAILED, problem=f"piece {expected_index} is missing"
        )
    if chunk_index < expected_index:
        result = LoadResult(
            month, Status.SKIPPED, (options.loaded_at or Month.end)(month)
        )
    else:
        (result,) = write_months(warehouse, landing, [month], options, chunk_index)
    if is_last and result.status != Status.FAILED:
        warehouse.record({month: result.loaded_at})
    return result
