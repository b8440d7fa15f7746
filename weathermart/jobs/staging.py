"""Move source files from the landing directory to the staging zone.

The zone has one numbered directory per delivery. Readers use only the latest, and only once it has
a success marker, so an interrupted run never exposes partial files or a mix of two days' data.
Delivered files are never deleted; retention is left to the zone's owner.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weathermart.session import run_concurrently
from weathermart.sources import files, filesystem, schemas
from weathermart.sources.feeds import (
    DEFAULT_FEED_FILES,
    FeedFiles,
    Sources,
    scan_gazetteer,
)
from weathermart.sources.sinks import sink_parquet
from weathermart.sources.sniffing import FORMAT_COLUMN, read_by_content

RETAIL_FORMATS = ("parquet", "csv", "detect")

log = logging.getLogger(__name__)


class MissingSourceError(FileNotFoundError):
    """A directory does not contain a complete delivery of all four sources."""


def stage_sources(
    spark: SparkSession,
    landing: str,
    staging: str,
    names: FeedFiles = DEFAULT_FEED_FILES,
    retail_format: str = "parquet",
    multiline: bool = False,
) -> None:
    """Move the four landed sources into the staging zone, superseding the previous delivery.

    Nothing is moved until all four have landed. Sources are moved out of their landing paths so
    they cannot be mistaken for the next day's. This is a no-op if nothing has landed since the last
    run. Rerunning after an interruption resumes the same delivery.

    A source in its native format is renamed. One that needs conversion or is on another file system
    is copied by the executors, then archived under ``_staged`` in the landing directory.

    Args:
        names: file names of the landed sources.
        retail_format: one of ``RETAIL_FORMATS``; ``detect`` infers it from each file's content.
        multiline: whether retail CSV values contain line breaks; if so, one task reads each file.
    """
    deliveries = _list_deliveries(spark, staging)
    landing_paths = vars(names.under(landing))
    if deliveries and not filesystem.is_write_complete(spark, deliveries[-1]):
        delivery = deliveries[-1].rsplit("/", 1)[-1]
    elif deliveries and _find_missing_sources(spark, landing_paths) == landing_paths:
        log.warning(
            "nothing new has landed in %s; %s stays current", landing, deliveries[-1]
        )
        return
    else:
        next_number = max(map(_parse_delivery_number, deliveries), default=0) + 1
        delivery = f"delivery-{next_number:06}-{uuid.uuid4().hex}"

    delivery_dir = f"{staging}/{delivery}"
    staged_paths, archive_paths = vars(names.under(delivery_dir)), vars(
        names.under(f"{landing}/_staged/{delivery}")
    )
    to_copy = (
        set() if filesystem.same_system(spark, landing, staging) else set(landing_paths)
    )
    to_copy |= set() if retail_format == "parquet" else {"retail_transactions"}
    pending = _find_missing_sources(
        spark,
        {
            name: (archive_paths if name in to_copy else staged_paths)[name]
            for name in landing_paths
        },
    )
    _require_sources(spark, {source: landing_paths[source] for source in pending})
    writers = {
        name: _prepare_source_writer(
            spark, name, landing_paths[name], retail_format, multiline
        )
        for name in pending
    }

    filesystem.make_folder(spark, delivery_dir)
    run_concurrently(
        spark,
        [
            partial(writers[name], staged_paths[name])
            for name in pending
            if name in to_copy
        ],
    )
    for source, target in pending.items():
        filesystem.move(spark, landing_paths[source], target)
    filesystem.write_marker(spark, f"{delivery_dir}/_NAMES", json.dumps(vars(names)))
    filesystem.write_marker(spark, f"{delivery_dir}/{filesystem.SUCCESS_MARKER}")


def read_staged(spark: SparkSession, staging: str) -> Sources:
    """Read the latest delivery, raising ``MissingSourceError`` if it is incomplete.

    Also accepts a directory that directly contains the four sources under their default names.
    """
    delivery_dir, names = staging, DEFAULT_FEED_FILES
    if deliveries := _list_deliveries(spark, staging):
        delivery_dir = deliveries[-1]
        if not filesystem.is_write_complete(spark, delivery_dir):
            raise MissingSourceError(f"the last delivery to {staging} was not finished")
        names = FeedFiles(
            **json.loads(filesystem.read_marker(spark, f"{delivery_dir}/_NAMES"))
        )
    _require_sources(spark, vars(names.under(delivery_dir)))
    return Sources.from_files(spark, delivery_dir, names)


def _list_deliveries(spark: SparkSession, staging: str) -> list[str]:
    return sorted(
        filesystem.glob(spark, staging, "delivery-*"), key=_parse_delivery_number
    )


def _parse_delivery_number(delivery: str) -> int:
    return int(delivery.rsplit("/", 1)[-1].split("-")[1])


def _find_missing_sources(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, str]:
    return {
        source: path
        for source, path in paths.items()
        if not filesystem.exists(spark, path)
    }


def _require_sources(spark: SparkSession, paths: Mapping[str, str]) -> None:
    if missing := [
        f"{source} ({path})"
        for source, path in _find_missing_sources(spark, paths).items()
    ]:
        raise MissingSourceError(f"missing source(s): {', '.join(missing)}")


def _prepare_source_writer(
    spark: SparkSession, source: str, path: str, retail_format: str, multiline: bool
) -> Callable[[str], None]:
    """Validate a landed source's columns and return a function that writes it to a given path."""
    match source:
        case "retail_transactions":
            return partial(
                sink_parquet, _read_retail(spark, path, retail_format, multiline)
            )
        case "city_gazetteer":
            return partial(files.write_csv, scan_gazetteer(spark, path), header=True)
    return partial(files.write_lines, files.scan_lines(spark, path))


def _read_retail(
    spark: SparkSession, path: str, retail_format: str, multiline: bool
) -> DataFrame:
    schema = schemas.RETAIL
    match retail_format:
        case "parquet":
            return files.scan_parquet(spark, path, schema.names)
        case "csv":
            return files.scan_csv_header(spark, path, schema.names, schema, multiline)
        case "detect":
            return read_by_content(spark, path, schema, multiline).drop(FORMAT_COLUMN)
    raise ValueError(
        f"retail_format must be one of {RETAIL_FORMATS}, not {retail_format!r}"
    )
