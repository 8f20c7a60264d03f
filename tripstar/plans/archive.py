"""Move old months from the live warehouse to a self-contained archive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from tripstar.months import count_rows_by_month
from tripstar.plans.warehouse import Warehouse
from tripstar.schemas import FOREIGN_KEYS
from tripstar.session import run_concurrently
from tripstar.sources.scratch import materialize, own_scratch


def archive_months(live: Warehouse, archive: Warehouse, keep: int) -> None:
    """Incrementally move the facts of all but the latest ``keep`` loaded months to the archive.

    Those months' ledger rows and the dimension rows their facts reference are copied too. The live
    warehouse drops timestamps referenced only by archived facts, but retains its ledger and key
    high-water marks, so loads skip archived months and never reuse a key.

    Rows are deleted only after they are archived, so an interrupted run is safe to retry. Storage
    written by this job's ``live`` is freed immediately; storage from earlier jobs is listed in
    ``live.unused_folders()``.
    """
    if keep < 0 or live.path.rstrip("/") == archive.path.rstrip("/"):
        raise ValueError(
            "the months to keep must be 0 or more, and the archive another folder"
        )
    archive.create_missing_tables()
    old_loads = dict(sorted(live.ledger().items(), reverse=True)[keep:])
    if months_to_archive := list(count_rows_by_month(live.facts.read(old_loads))):
        facts = live.facts.read(months_to_archive)
        copy_jobs = (
            partial(_copy_dimension_rows, live, archive, facts, name)
            for name in FOREIGN_KEYS
        )
        run_concurrently(live.spark, *copy_jobs)
        archive.facts.replace_months(facts, months_to_archive)
    if not old_loads.items() <= archive.ledger().items():
        archive.record(old_loads)
    if months_to_archive:
        live.facts.replace_months(live.facts.read([]), months_to_archive)
    _drop_archived_datetimes(live, archive)
    for table in (live.facts, live.datetimes):
        table.free_own_writes()


def _get_referenced_keys(facts: DataFrame, dimension: str) -> DataFrame:
    key, foreign_keys = FOREIGN_KEYS[dimension]
    return facts.select(explode(array(*foreign_keys)).alias(key)).distinct()


def _copy_dimension_rows(
    live: Warehouse, archive: Warehouse, facts: DataFrame, name: str
) -> None:
    key, _ = FOREIGN_KEYS[name]
    referenced = live[name].join(_get_referenced_keys(facts, name), key, "left_semi")
    table = archive.tables[name]
    if name == "location_dim":
        # Upsert, since a version that was current when archived may have been closed later.
        table.replace(
            table.read().join(referenced, key, "left_anti").unionByName(referenced)
        )
    else:
        table.append(
            referenced.join(table.read(), key, "left_anti").repartitionByRange(key)
        )


def _drop_archived_datetimes(live: Warehouse, archive: Warehouse) -> None:
    """Drop archived timestamps no live fact references, rewriting only affected calendar months."""
    key = "datetime_id"
    with own_scratch(live.spark):
        archived = live["datetime_dim"].join(archive["datetime_dim"], key, "left_semi")
        unreferenced = archived.join(
            _get_referenced_keys(live["trips_fact"], "datetime_dim"), key, "left_anti"
        )
        unreferenced = materialize(unreferenced.select(key, "full_datetime"))
        if months := live.datetimes.months_of(unreferenced):
            retained = live.datetimes.read(months).join(unreferenced, key, "left_anti")
            live.datetimes.replace_months(
                retained.repartitionByRange("full_datetime"), months
            )
