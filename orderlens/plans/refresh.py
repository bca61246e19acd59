"""Daily ETL refresh: clean the export, then replace the enriched order lines table and the two KPI marts."""

import datetime
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from orderlens.errors import ConfigurationError, OrderLensError
from orderlens.functions.numbers import total
from orderlens.operators import csv_lines, marts
from orderlens.operators.cleansing import (
    clean_and_rejected_lines,
    clean_lines,
    enrich_lines,
    rejected_lines,
)
from orderlens.operators.delay_models import RISK_PREDICTORS, etl_delay_score
from orderlens.operators.joins import join_lookup_tables
from orderlens.operators.quality import require_not_null
from orderlens.schema import EXPORT_COLUMNS, KEY_COLUMNS
from orderlens.session import bounded_tasks_by_size, in_background, materialize
from orderlens.sources import storage
from orderlens.sources.csv_files import csv_sink
from orderlens.sources.database import jdbc_options, replace_database_tables
from orderlens.sources.releases import (
    expire_releases,
    has_releases,
    open_release,
    publish_release,
)
from orderlens.sources.run_log import RunLog
from orderlens.sources.tables import (
    input_fingerprint,
    resolve_output_folder,
    read_csv_lines,
    read_export,
    read_if_present,
    replace_table,
)

_MARTS = {"kpi_regional": marts.kpi_regional, "kpi_category": marts.kpi_category}


class RunStopped(OrderLensError):
    """Raised when a run is intentionally stopped between stages."""


@dataclass
class ReleaseWriter:
    """Writes the outputs of a release, skipping stages completed by a previous run."""

    spark: SparkSession
    folder: str
    log: RunLog
    stop_after: str | None
    main_tables: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to the release and read it back."""
        self._run(name, lambda: replace_table(df, self.folder, name))
        return read_if_present(self.spark, f"{self.folder}/{name}", df.schema)

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Export a table as CSV files under ``csv/<name>``."""
        self._run(f"csv/{name}", lambda: csv_sink(df, f"{self.folder}/csv", name))
        return df

    def write_main_tables(
        self, cleaned: DataFrame, rejected: DataFrame, score_delays: bool = False
    ) -> DataFrame:
        """Write the enriched lines, both marts, their CSV exports and the quarantine table, and return the lines."""
        # Build the marts from the written lines so the export is cleaned once and all three tables are consistent.
        lines = self._order_lines(cleaned, score_delays)

        def write_mart(name: str) -> DataFrame:
            return self.export(name, self.table(name, _MARTS[name](lines)))

        with in_background(self.spark) as submit:
            submit(self.table, "quarantine", rejected)
            submit(self.export, "order_lines", lines)
            mart_futures = {name: submit(write_mart, name) for name in _MARTS}
        self.main_tables = {"order_lines": lines} | {
            name: future.result() for name, future in mart_futures.items()
        }
        return lines

    def _run(self, stage: str, write: Callable[[], object]) -> None:
        if storage.is_complete(self.spark, f"{self.folder}/{stage}"):
            self.log.record(stage, "kept")
            return
        write()
        self.log.record(stage, "written")
        if stage == self.stop_after:
            raise RunStopped(f"stopped after {stage}")

    def _order_lines(self, cleaned: DataFrame, score_delays: bool) -> DataFrame:
        path = f"{self.folder}/order_lines"
        lines = require_not_null(enrich_lines(cleaned), KEY_COLUMNS)

        def write() -> None:
            output_df = etl_delay_score(materialize(lines)) if score_delays else lines
            # Partition by year and sort by date to enable partition pruning and data skipping on date filters.
            output_df.sortWithinPartitions("order_year", "order_date").write.parquet(
                path, "overwrite", "order_year"
            )

        self._run("order_lines", write)
        score_column_ddl = ", delay_probability double" if score_delays else ""
        return read_if_present(
            self.spark, path, lines.schema.toDDL() + score_column_ddl
        )


@contextmanager
def new_release(
    spark: SparkSession,
    source: str,
    output: str,
    variant: str,
    *,
    input_table: str = "raw_order_lines",
    run_date: datetime.date | None = None,
    stop_after: str | None = None,
) -> Iterator[ReleaseWriter]:
    """Yield a release writer, log the run, and publish the release if the block exits without an error.

    Readers see the previous release until then. An incomplete release with the same ``variant`` and unchanged
    input is resumed. If a SQL database is configured, the main tables are copied to it.
    """
    with RunLog(spark, output, run_date) as log:
        folder = open_release(
            spark, output, f"{input_fingerprint(spark, source, input_table)}_{variant}"
        )
        release = ReleaseWriter(spark, folder, log, stop_after)
        yield release
        if jdbc := jdbc_options(spark):
            replace_database_tables(spark, release.main_tables, jdbc)
            log.record("database", "written")
        publish_release(spark, folder)


def run_etl(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    run_date: datetime.date | None = None,
    score_delays: bool = False,
    stop_after: str | None = None,
) -> dict[str, DataFrame]:
    """Publish ``order_lines``, ``kpi_regional`` and ``kpi_category`` as one release and return them.

    The release also contains rejected rows in ``quarantine`` and CSV exports under ``csv``. After a failure, a
    rerun on unchanged input skips completed stages. ``stop_after`` injects a failure after the named stage,
    for testing recovery.
    """
    variant = "scored" if score_delays else "plain"
    with new_release(
        spark, source, output, variant, run_date=run_date, stop_after=stop_after
    ) as release:
        raw = read_export(spark, source)
        with bounded_tasks_by_size(raw):
            release.write_main_tables(*clean_and_rejected_lines(raw), score_delays)
    return release.main_tables


def daily_etl_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: datetime.date | None = None,
    keep_releases: int = 0,
) -> DataFrame:
    """Run the daily refresh and return the published lines, deduplicated by line id, with six derived columns.

    If ``keep_releases`` is set, retain that many of the latest releases and mark the rest as expired.
    """
    output = resolve_output_folder(spark, source, output)
    lines = run_etl(spark, source, output, run_date=run_date)["order_lines"]
    if keep_releases:
        expire_releases(spark, output, keep_releases)
    return lines


def daily_etl_strict_import(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Run the daily refresh from incoming CSV files, rejecting an entire file if any line is malformed.

    The ``refused_files`` table lists each rejected file with its first malformed line. Published lines and
    quarantined rows include their source file name and line number.
    """
    output = resolve_output_folder(spark, source, output)
    with new_release(
        spark,
        source,
        output,
        "strict",
        input_table="order_csv_lines",
        run_date=run_date,
    ) as release:
        lines = read_csv_lines(spark, source)
        rejected_files = release.table("refused_files", csv_lines.refused_files(lines))
        accepted = csv_lines.parse_order_lines(
            join_lookup_tables(
                lines, {"file_name": rejected_files.select("file_name")}, "left_anti"
            )
        )
        # Nest the file name in a struct so it is not trimmed. The struct comes last, so it is only a dedup tiebreaker.
        raw = accepted.select(
            *EXPORT_COLUMNS, struct(*csv_lines.LINE_KEY).alias("origin")
        )
        published = release.write_main_tables(
            clean_lines(raw).select(*EXPORT_COLUMNS, "origin.*"),
            rejected_lines(raw).select("origin.*", *EXPORT_COLUMNS, "reason"),
        )
    return published.select(*EXPORT_COLUMNS, *csv_lines.LINE_KEY)


def etl_delay_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Run the daily refresh with delay scoring and return each line's delay probability and predictors."""
    tables = run_etl(
        spark,
        source,
        resolve_output_folder(spark, source, output),
        run_date=run_date,
        score_delays=True,
    )
    return tables["order_lines"].select(
        "row_id", *RISK_PREDICTORS, "is_delayed", "delay_probability"
    )


def daily_etl_restart(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Simulate a failure after the first write, rerun the refresh, and return control totals per published table."""
    output = resolve_output_folder(spark, source, output)
    with suppress(RunStopped):
        run_etl(spark, source, output, stop_after="order_lines")

    def compute_control_totals(name: str, df: DataFrame) -> DataFrame:
        sales = (
            col("sales")
            if name == "order_lines"
            else col("total_sales").cast("decimal(24,4)")
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            total(sales).cast("double").alias("total_sales"),
        )

    tables = run_etl(spark, source, output)
    return reduce(
        DataFrame.unionByName,
        (compute_control_totals(name, df) for name, df in tables.items()),
    )


def _replace_mart(
    spark: SparkSession, source: str, output: str | None, name: str
) -> DataFrame:
    output = resolve_output_folder(spark, source, output)
    if has_releases(spark, output):
        raise ConfigurationError(
            f"{output} publishes {name} in releases; run the whole refresh, or use another folder"
        )
    return replace_table(
        _MARTS[name](enrich_lines(clean_lines(read_export(spark, source)))),
        output,
        name,
    )


def kpi_regional_mart(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replace only ``kpi_regional``: sales, order and delivery metrics by the line's region, year and quarter."""
    return _replace_mart(spark, source, output, "kpi_regional")


def kpi_category_mart(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replace only ``kpi_category``: sales and line counts by category, sub-category and year."""
    return _replace_mart(spark, source, output, "kpi_category")
