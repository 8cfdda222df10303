"""Bronze: every monthly file as it was received, once, with its name and load time.

Whether a file is loaded is decided by its name and from the table's commit log; no row is read for it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstrata.functions.months import file_of_month
from tripstrata.functions.times import utc_now, timestamp_ntz_literal
from tripstrata.operators.evolution import SchemaMismatch, conform_parts
from tripstrata.plans.loading import (
    MISSING,
    REFUSED,
    SKIPPED,
    WAITING,
    LoadResult,
    commit_files,
)
from tripstrata.plans.warehouse import Warehouse
from tripstrata.schemas import PROVENANCE_SCHEMA
from tripstrata.sources.commit_log import Version
from tripstrata.sources.landing import FileBatch, MonthlyFileSource

log = logging.getLogger(__name__)

INITIAL_REVISION = 0


class LatePartsError(ValueError):
    """Parts of a month landed after it had been marked as whole and loaded."""


def with_provenance(
    delivered: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Delivered rows in the bronze layout: their own columns, ``_source_file`` and ``_ingested_at``."""
    provenance = {
        "_source_file": F.col("source_file"),
        "_ingested_at": timestamp_ntz_literal(loaded_at or utc_now()),
    }
    return delivered.withColumns(provenance).drop("source_file")


def to_raw_layout(bronze_rows: DataFrame) -> DataFrame:
    """Bronze rows with the file name under ``source_file``, as the cleaning rules and audits expect it."""
    return bronze_rows.withColumnRenamed("_source_file", "source_file")


def is_loaded(warehouse: Warehouse, month: str) -> bool:
    """Whether bronze holds a month (``YYYY-MM``), even if its file had no rows."""
    return file_of_month(month) in warehouse.bronze.current().partitions


def ingest_month(
    warehouse: Warehouse, source: MonthlyFileSource, month: str
) -> LoadResult:
    """Load one month (``YYYY-MM``) unless bronze has it.

    Raises ``FileNotFoundError`` if it has not arrived in full, and the problem if it is refused.
    """
    (load,) = ingest_files(warehouse, source, [file_of_month(month)])
    if load.outcome in (MISSING, WAITING):
        raise FileNotFoundError(f"{load.source_file} has not arrived in full")
    if load.problem:
        raise load.problem
    return load


def ingest_files(
    warehouse: Warehouse, source: MonthlyFileSource, files: Iterable[str] | None = None
) -> list[LoadResult]:
    """Load the named files, or all that are there, and report on each in month order.

    A file that lacks a trip column or whose values do not fit is refused before anything of it is written, and so
    are parts that come after their month was loaded. Neither keeps the other files from being loaded.
    """
    base = warehouse.bronze.current()
    arrived = set(source.files())
    unfinished = set(source.unfinished())
    stored = base.partitions
    wanted = sorted(arrived | unfinished if files is None else set(files))
    new = [name for name in wanted if name in arrived and name not in stored]
    loads = {
        load.source_file: load for load in _load_or_reject(warehouse, base, source, new)
    }
    versions = warehouse.bronze.current().number
    for name in (name for name in wanted if name not in loads):
        if name not in stored:
            log.warning("%s has not arrived in full", name)
            loads[name] = LoadResult(
                name, WAITING if name in unfinished else MISSING, versions
            )
        elif (
            name in arrived
            and stored[name].parts
            and (late := source.count_parts(name) - stored[name].parts) > 0
        ):
            problem = LatePartsError(
                f"{name} has gained {late} parts since it was loaded; restate it to take them in"
            )
            loads[name] = LoadResult(name, REFUSED, versions, problem=problem)
        else:
            loads[name] = LoadResult(name, SKIPPED, versions)
    return [loads[name] for name in wanted]


def conform_to_bronze(base: Version, delivery: FileBatch) -> DataFrame:
    """A delivery's rows in the column order and types of a version of bronze."""
    trip_columns = StructType(
        [column for column in base.schema if column.name not in PROVENANCE_SCHEMA.names]
    )
    return conform_parts(delivery.parts, delivery.scans, trip_columns)


def ingest_rows(
    warehouse: Warehouse, delivered: DataFrame, files: Iterable[str] | None = None
) -> list[LoadResult]:
    """Load whole files that are given as rows, skipping those whose name bronze holds.

    With ``files``, only those are considered, and no job runs if all are loaded. Without, every new file
    among the rows is loaded and only those are reported.
    """
    if files is not None:
        return replace_files(
            warehouse, delivered, dict.fromkeys(files, INITIAL_REVISION)
        )
    base = warehouse.bronze.current()
    return _write_to_bronze(
        warehouse,
        base,
        FileBatch({}, [delivered.filter(~F.col("source_file").isin(*base.partitions))]),
        {},
    )


def replace_files(
    warehouse: Warehouse,
    delivered: DataFrame,
    revisions: Mapping[str, int],
    parts: Mapping[str, int] | None = None,
) -> list[LoadResult]:
    """Replace or add each file, in one version each, unless bronze holds that revision or a later one."""
    base = warehouse.bronze.current()
    stored = base.revisions
    newer = {
        name: revision
        for name, revision in revisions.items()
        if name not in stored or revision > stored[name]
    }
    counts = {name: (parts or {}).get(name) for name in newer}
    delivery = FileBatch(counts, [delivered.filter(F.col("source_file").isin(*newer))])
    loads = _write_to_bronze(warehouse, base, delivery, newer) if newer else []
    skipped = [
        LoadResult(name, SKIPPED, base.number + len(loads))
        for name in revisions
        if name not in newer
    ]
    return sorted(loads + skipped, key=lambda load: load.source_file)


def _load_or_reject(
    warehouse: Warehouse, base: Version, source: MonthlyFileSource, files: Sequence[str]
) -> Iterator[LoadResult]:
    """Files that were to be stored together and do not all fit are tried one by one."""
    pending = list(source.deliveries(files))
    while pending:
        delivery = pending.pop(0)
        try:
            loads = _write_to_bronze(warehouse, base, delivery, {})
        except SchemaMismatch as problem:
            if len(delivery.parts) == 1:
                yield LoadResult(*delivery.parts, REFUSED, base.number, problem=problem)
            else:
                pending[:0] = [
                    alone
                    for name in delivery.parts
                    for alone in source.deliveries([name])
                ]
        else:
            yield from loads
            base = warehouse.bronze.version(loads[-1].versions)


def _write_to_bronze(
    warehouse: Warehouse,
    base: Version,
    delivery: FileBatch,
    revisions: Mapping[str, int],
) -> list[LoadResult]:
    """Write all files in one job. Those that the delivery names count as loaded even if they have no rows."""
    rows = with_provenance(conform_to_bronze(base, delivery))
    staged = [
        replace(
            each,
            revision=revisions.get(each.partition, INITIAL_REVISION),
            parts=delivery.parts.get(each.partition),
        )
        for each in warehouse.bronze.stage(rows, delivery.parts)
    ]
    return commit_files(warehouse.bronze, base, staged, rows.schema)
