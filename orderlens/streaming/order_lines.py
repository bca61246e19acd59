"""Streaming maintenance of the cleaned, deduplicated order line table and the regional mart built on it.

The table is a change log that also serves as the state. A batch appends only new line ids and corrections
that supersede the stored version; redelivered duplicates are not written. Files are sorted by line id, and compaction
clusters them by id range. Since ids are assigned sequentially, looking up a batch's ids skips nearly all files,
as well as the Parquet pages of other ranges in the remaining files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, shiftright, trunc
from pyspark.sql.streaming import DataStreamWriter

from orderlens.operators.cleansing import (
    calendar_parts,
    clean_lines,
    dedup_rows,
    rejected_lines,
)
from orderlens.operators.joins import join_lookup_tables
from orderlens.operators.marts import (
    REGIONAL_KEYS,
    kpi_regional_from_totals,
    regional_totals,
)
from orderlens.schema import EXPORT_COLUMNS, LINE_SCHEMA
from orderlens.session import create_local_table
from orderlens.sources.tables import replace_table
from orderlens.sources.versions import Versions
from orderlens.streaming.runner import checkpointed_writer
from orderlens.streaming.sinks import ChangeLog, add_to_totals, append_batch

# A range holds 2 ** 22 consecutive ids. Range numbers wrap around, which bounds their count when ids are sparse.
_RANGE_BITS = 22
_MAX_RANGES = 4096

# A line's first version is revision 0, and each correction increments the revision.
_LOG_COLUMNS = "revision int, id_range int, quarter date"
_MEASURED = ("row_id", "order_id", "order_date", "ship_date", "region", "sales")


def _data_skipping_columns() -> dict[str, Column]:
    """Return the low-cardinality columns stored so that lookups can skip files using Parquet statistics."""
    id_range = pmod(shiftright("row_id", _RANGE_BITS), _MAX_RANGES).cast("int")
    return {"id_range": id_range, "quarter": trunc("order_date", "quarter")}


def _cluster_by_id(lines: DataFrame) -> DataFrame:
    """Add the data-skipping columns and sort each partition by line id, the order deduplication already produces."""
    return lines.withColumns(_data_skipping_columns()).sortWithinPartitions("row_id")


def _data_skipping_predicate(lines: DataFrame, column: str) -> Column:
    """Build a predicate matching log rows whose value in a data-skipping column also occurs in ``lines``."""
    values = [
        value
        for (value,) in lines.select(_data_skipping_columns()[column])
        .distinct()
        .collect()
    ]
    return col(column).isin(values)


def _prune_log(log_df: DataFrame, lines: DataFrame, column: str) -> DataFrame:
    return log_df.filter(_data_skipping_predicate(lines, column))


def _current_versions(
    versions: DataFrame, log_df: DataFrame | None = None
) -> DataFrame:
    """Drop versions superseded by a correction in ``log_df`` (default ``versions``). Aggregates only corrections."""
    corrections = (versions if log_df is None else log_df).filter("revision > 0")
    latest_revisions = corrections.groupBy("row_id").agg(
        F.max("revision").alias("newest")
    )
    return (
        versions.join(latest_revisions, "row_id", "left")
        .filter("revision = coalesce(newest, 0)")
        .select(*versions.columns)
    )


def _compact_versions(versions: DataFrame) -> DataFrame:
    return _cluster_by_id(_current_versions(versions).hint("rebalance", "id_range"))


def _line_log(spark: SparkSession, output: str) -> ChangeLog:
    schema = f"{LINE_SCHEMA.toDDL()}, {_LOG_COLUMNS}"
    return ChangeLog(spark, f"{output}/order_lines", schema, _compact_versions)


def read_order_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the line table: for each line id, the cleaned version that sorts first among those seen so far.

    Only id ranges with a correction can contain superseded versions, so the other ranges are read without a join.
    """
    log_df = _line_log(spark, output).read()
    in_corrected_range = _data_skipping_predicate(
        log_df.filter("revision > 0"), "id_range"
    )
    return (
        log_df.filter(~in_corrected_range)
        .unionByName(_current_versions(log_df.filter(in_corrected_range)))
        .select(*EXPORT_COLUMNS)
    )


def _materialize_work_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Materialize ``df`` to avoid recomputation. Each batch overwrites the directory, so files do not accumulate."""
    return replace_table(df, f"{output}/work", name)


def _upsert(batch_df: DataFrame, batch_id: int, output: str) -> DataFrame:
    """Upsert a batch and return the changed rows. Comparing only with earlier batches makes replays idempotent."""
    append_batch(rejected_lines(batch_df), batch_id, f"{output}/quarantine")
    log = _line_log(batch_df.sparkSession, output)
    if not log.runs(before=batch_id):
        return log.append(
            _cluster_by_id(clean_lines(batch_df).withColumn("revision", lit(0))),
            batch_id,
        )

    incoming = _materialize_work_table(clean_lines(batch_df), output, "arrivals")
    existing = _materialize_work_table(
        _stored_versions(log.read(before=batch_id), incoming), output, "challenged"
    )
    # Incoming rows have a null revision, so they sort after an otherwise identical stored version.
    candidates = existing.select(*EXPORT_COLUMNS, "revision").unionByName(
        incoming, allowMissingColumns=True
    )
    upserts = dedup_rows(candidates).filter(isnull("revision")).drop("revision")
    next_revisions = existing.select("row_id", (col("revision") + 1).alias("revision"))
    return log.append(
        _cluster_by_id(
            upserts.join(next_revisions, "row_id", "left").fillna({"revision": 0})
        ),
        batch_id,
    )


def _stored_versions(log_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up the current logged version of each line id in ``lines``."""
    return _current_versions(
        _prune_log(log_df, lines, "id_range").join(lines, "row_id", "left_semi")
    )


def order_lines_writer(raw_df: DataFrame, output: str) -> DataStreamWriter:
    """Upsert cleaned lines into ``order_lines`` and append rows that lack a key to ``quarantine``.

    As in the daily refresh, the version of a line that sorts first is kept, regardless of arrival order.
    """
    return checkpointed_writer(raw_df, output).foreachBatch(
        lambda batch_df, batch_id: _upsert(batch_df, batch_id, output)
    )


def kpi_regional_writer(raw_df: DataFrame, output: str) -> DataStreamWriter:
    """Upsert lines like ``order_lines_writer`` and incrementally update ``kpi_regional`` to match a full rebuild."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = _upsert(batch_df, batch_id, output)
        prior_log_df = _line_log(batch_df.sparkSession, output).read(before=batch_id)
        add_to_totals(
            _regional_delta(changes, prior_log_df, output),
            batch_id,
            f"{output}/kpi_regional",
            REGIONAL_KEYS,
        )

    return checkpointed_writer(raw_df, output).foreachBatch(process_batch)


def _regional_delta(
    changes: DataFrame, prior_log_df: DataFrame, output: str
) -> DataFrame:
    """Compute the delta to the regional totals for changed lines, retracting superseded versions.

    Totals are additive over disjoint sets of orders or quarters, including distinct order counts. The delta is
    therefore the after-minus-before difference over only the affected orders and quarters.
    """
    if prior_log_df.isEmpty():
        return regional_totals(calendar_parts(changes))
    superseded = _stored_versions(prior_log_df, changes.filter("revision > 0"))
    changed_versions = _materialize_work_table(
        superseded.select(*_MEASURED).union(changes.select(*_MEASURED)),
        output,
        "touched",
    )
    pruned_log_df = _prune_log(prior_log_df, changed_versions, "quarter").select(
        *_MEASURED, "revision"
    )
    affected_lines = join_lookup_tables(
        pruned_log_df,
        {"order_id": changed_versions.select("order_id").distinct()},
        "left_semi",
    )
    before = _materialize_work_table(
        _current_versions(affected_lines, prior_log_df).drop("revision"),
        output,
        "concerned",
    )
    after = before.join(changes, "row_id", "left_anti").unionByName(
        changes.select(*_MEASURED)
    )

    new_totals = regional_totals(calendar_parts(after))
    old_totals = regional_totals(calendar_parts(before))
    negated_measures = {
        name: -col(name) for name in old_totals.columns if name not in REGIONAL_KEYS
    }
    return new_totals.unionByName(old_totals.withColumns(negated_measures))


def read_kpi_regional(spark: SparkSession, output: str) -> DataFrame:
    """Read the regional mart as of the last completed batch."""
    schema = regional_totals(
        calendar_parts(create_local_table(spark, LINE_SCHEMA))
    ).schema
    return kpi_regional_from_totals(
        Versions(spark, f"{output}/kpi_regional").read(schema)
    )
