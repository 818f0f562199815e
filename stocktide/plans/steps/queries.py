"""Queries that run individual steps against a directory of tables, listed in pipeline order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_zip, col, count, inline, lit

from stocktide.functions import cells
from stocktide.functions.aggregates import total
from stocktide.functions.display import emphasis, is_month_end
from stocktide.functions.order_lines import STATUSES, ship_day, ships_in
from stocktide.functions.text import composite_label
from stocktide.horizon import DEFAULT_RUN_TIME
from stocktide.operators import cleansing, reshape, validation
from stocktide.operators.dedup import keep_first
from stocktide.operators.ordering import number_rows
from stocktide.plans.loading.audit import AUDIT_TABLE, compute_table_totals
from stocktide.plans.loading.refresh import import_tables, refresh_from_folder
from stocktide.plans.quality.sheets import cleaning_changes
from stocktide.plans.reports.stock import save_projection, stock_matrix
from stocktide.plans.reports.summary import (
    SUMMARY_REPORT,
    create_summary_view,
    export_summary_workbooks,
    order_summary,
)
from stocktide.plans.stock import movements, parts
from stocktide.plans.stock.projection import (
    StockPlan,
    expand_steps_to_days,
    project_inventory,
)
from stocktide.sources import workbooks
from stocktide.sources.store import TableStore
from stocktide.sources.tables import (
    ALIASES,
    EXCLUSIONS,
    create_literal_df,
    read_sheet,
    read_table,
    read_tables,
)
from stocktide.specs import (
    CUSTOMERS,
    ORDERS,
    LINEAGE_COLUMNS,
    PRODUCTS,
    SHIPMENTS,
    UNIQUE_ORDERS,
)

# Cell parsing


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw workbook header with the trimmed form used for matching."""
    header_pairs = arrays_zip(
        col("headers").alias("raw_header"), workbooks.stripped_headers().alias("header")
    )
    headers = workbooks.scan_workbook_table(spark, data_dir).select(
        "file_id", "sheet_name", inline(header_pairs)
    )
    return headers.filter("raw_header IS NOT NULL").distinct()


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks' raw product rows with headers mapped to table column names."""
    return workbooks.extract_sheet_rows(
        workbooks.scan_workbook_table(spark, data_dir), PRODUCTS
    )


def missing_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null shipment cells that cleaning converts to null."""
    changes = cleaning_changes(read_sheet(spark, data_dir, SHIPMENTS), SHIPMENTS)
    return changes.filter("clean_value IS NULL").drop("clean_value")


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from each shipment row's part number."""
    return read_sheet(spark, data_dir, SHIPMENTS).select(
        "row_id", cells.strip_text(col("part_no")).alias("part_no")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every mapped column of the product sheet."""
    cleaned = cleansing.clean_columns(
        read_sheet(spark, data_dir, PRODUCTS), PRODUCTS.column_names
    )
    return cleaned.select("row_id", *PRODUCTS.column_names)


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order line's desired and standard delivery strings as dates."""
    columns = ["desired_delivery", "standard_delivery"]
    return cleansing.coerce_dates(
        read_table(spark, data_dir, ORDERS.name).select("line_id", *columns), columns
    )


def coerce_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order row's quantity as a number, before integer truncation."""
    cleaned = cleansing.clean_columns(read_sheet(spark, data_dir, ORDERS), ["quantity"])
    return cleaned.select("row_id", cells.read_number("quantity").alias("quantity"))


def truncate_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each order row's ``saved_at`` and ``order_date`` to dates."""
    columns = ["saved_at", "order_date"]
    return cleansing.coerce_dates(
        read_sheet(spark, data_dir, ORDERS).select("row_id", *columns), columns
    )


def fill_eta_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment row's ETA year, derived from ``eta`` when missing."""
    coerced = validation.coerce_cells(read_sheet(spark, data_dir, SHIPMENTS), SHIPMENTS)
    return coerced.select("row_id", "eta", "eta_year")


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order line's composite label from its estimate and part numbers."""
    label = composite_label(*UNIQUE_ORDERS.unique)
    return read_table(spark, data_dir, ORDERS.name).select(
        "line_id", label.alias("line_label")
    )


# Row validation


def cast_to_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast product rows to their declared types; unparseable values become null."""
    validated = validation.check_rows(read_sheet(spark, data_dir, PRODUCTS), PRODUCTS)
    return validated.select("row_id", *PRODUCTS.column_names)


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected order rows with their validation errors."""
    validated = validation.check_rows(read_sheet(spark, data_dir, ORDERS), ORDERS)
    return validated.filter(~validation.is_accepted()).select(
        *LINEAGE_COLUMNS, col(validation.FAULTS).alias("faults")
    )


def enforce_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid product row is retained when deduplicating by primary key."""
    validated = validation.check_rows(read_sheet(spark, data_dir, PRODUCTS), PRODUCTS)
    key_checked = validation.enforce_unique_key(
        validated.filter(validation.is_accepted()), PRODUCTS
    )
    return key_checked.select(
        "row_id", "part_no", validation.is_accepted().alias("takes_key")
    )


def consolidate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipment rows by part and ETA, before quantities are truncated and validated."""
    coerced = validation.coerce_cells(read_sheet(spark, data_dir, SHIPMENTS), SHIPMENTS)
    return validation.consolidate(coerced, SHIPMENTS).select(
        "part_no", "eta", "qty", "po_no", "row_count"
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to order rows in load order."""
    return number_rows(
        read_sheet(spark, data_dir, ORDERS).select(*LINEAGE_COLUMNS),
        "load_position",
        ["row_id"],
    )


# Table storage


def table_create(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create the shipment table from its spec if it does not exist, then load the stored shipments."""
    with TableStore(spark, target).transaction() as txn:
        txn.create(SHIPMENTS.name, SHIPMENTS.schema)
        txn.reload(SHIPMENTS.name, read_table(spark, data_dir, SHIPMENTS.name))
    return txn.read(SHIPMENTS.name)


def table_reload(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the product master from its sheet, preserving the schema, and return the table."""
    store = import_tables(TableStore(spark, target), data_dir, [PRODUCTS])
    return refresh_from_folder(store, data_dir, [PRODUCTS]).read(PRODUCTS.name)


def table_recreate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recreate the shipment table from its sheet, adding ``row_id`` to the schema, and return the table."""
    store = import_tables(TableStore(spark, target), data_dir, [SHIPMENTS])
    return refresh_from_folder(store, data_dir, [SHIPMENTS], recreate=True).read(
        SHIPMENTS.name
    )


def refresh_atomic(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the table totals visible ``before`` and ``after`` a full refresh's atomic commit."""
    store = import_tables(TableStore(spark, target), data_dir)
    snapshots = {
        "before": store.snapshot(),
        "after": refresh_from_folder(store, data_dir),
    }
    return reshape.union_by_name(
        compute_table_totals(snapshot).withColumn("moment", lit(name))
        for name, snapshot in snapshots.items()
    )


def load_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all sheets and return the full audit log, including each load's unmapped and missing columns."""
    audit_log = refresh_from_folder(TableStore(spark, target), data_dir).read(
        AUDIT_TABLE
    )
    return audit_log.withColumns(
        {name: array_join(name, ",") for name in ("unmapped_columns", "absent_columns")}
    )


def view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the order summary as a temporary view and read it from the catalog."""
    create_summary_view(import_tables(TableStore(spark), data_dir).snapshot())
    return spark.table(SUMMARY_REPORT)


# Projection inputs


def effective_ship_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date on which each order line is deducted from stock."""
    return read_table(spark, data_dir, ORDERS.name).select(
        "line_id", ship_day().alias("ship_day")
    )


def filter_firm_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose status counts as firm demand."""
    return (
        read_table(spark, data_dir, ORDERS.name)
        .filter(STATUSES.is_firm())
        .select("line_id", "part_no", "status")
    )


def filter_horizon(spark: SparkSession, data_dir: str, **plan_options) -> DataFrame:
    """Return the order lines that ship within the horizon."""
    plan = StockPlan.from_folder(spark, data_dir, **plan_options)
    return plan.orders.filter(ships_in(plan.horizon)).select(
        "line_id", "part_no", ship_day().alias("ship_day")
    )


def horizon_calendar(spark: SparkSession, data_dir: str, **plan_options) -> DataFrame:
    """Count the shipments and firm order lines on every day of the horizon."""
    plan = StockPlan.from_folder(spark, data_dir, **plan_options)
    days = create_literal_df(spark, [[day] for day in plan.horizon.days()], "day date")
    events = (
        plan.arrivals()
        .union(plan.departures())
        .select("day", lit(1).alias("movements"))
    )
    return (
        reshape.union_by_name([days, events])
        .groupBy("day")
        .agg(total("movements").alias("movements"))
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop product rows with a null part number or month-end stock."""
    return (
        normalize_text(spark, data_dir)
        .select("row_id", "part_no", "month_end_stock")
        .dropna()
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate complete product rows by part, keeping the first as the source of opening stock."""
    return keep_first(drop_incomplete(spark, data_dir), ["part_no"], ["row_id"])


def distinct_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product sheet's distinct part numbers with their order of first appearance."""
    return parts.opening_stock(read_sheet(spark, data_dir, PRODUCTS)).select(
        "part_no", "master_position"
    )


def daily_receipts(spark: SparkSession, data_dir: str, **plan_options) -> DataFrame:
    """Sum inbound units by part and horizon day, including parts missing from the product master."""
    arrivals = StockPlan.from_folder(spark, data_dir, **plan_options).arrivals()
    return arrivals.groupBy("part_no", "day").agg(total("units").alias("units"))


def daily_demand(spark: SparkSession, data_dir: str, **plan_options) -> DataFrame:
    """Sum firm outbound units by part and horizon day, including parts missing from the product master."""
    departures = StockPlan.from_folder(spark, data_dir, **plan_options).departures()
    return departures.groupBy("part_no", "day").agg((-total("units")).alias("units"))


def known_parts(spark: SparkSession, data_dir: str, **plan_options) -> DataFrame:
    """Filter daily demand to parts in the product master."""
    return parts.filter_known_parts(
        daily_demand(spark, data_dir, **plan_options),
        read_table(spark, data_dir, PRODUCTS.name),
    )


def exclude_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product master without excluded parts."""
    return parts.exclude_parts(*read_tables(spark, data_dir, PRODUCTS.name, EXCLUSIONS))


def _opening_stock_by_rule_kind(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    alias_rules = read_table(spark, data_dir, ALIASES).filter(col("kind") == kind)
    merged = parts.apply_aliases(exclude_parts(spark, data_dir), alias_rules)
    return merged.groupBy("part_no").agg(
        total("month_end_stock").alias("opening"), count("*").alias("source_parts")
    )


def merge_alias_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening stock with only the one-to-one alias rules applied."""
    return _opening_stock_by_rule_kind(spark, data_dir, "pair")


def merge_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening stock with only the many-to-one alias rules applied."""
    return _opening_stock_by_rule_kind(spark, data_dir, "group")


# Projection and reporting


def running_balance(spark: SparkSession, data_dir: str, **plan_options) -> DataFrame:
    """Return the sparse projection: one row per merged part and day with a movement."""
    return StockPlan.from_folder(spark, data_dir, **plan_options).steps()


def part_calendar(spark: SparkSession, data_dir: str, **plan_options) -> DataFrame:
    """Return one row per master part and horizon day."""
    plan = StockPlan.from_folder(spark, data_dir, **plan_options)
    return expand_steps_to_days(
        plan.opening().select("part_no", "day", lit(plan.horizon.end).alias("last_day"))
    )


def densify_movements(spark: SparkSession, data_dir: str, **plan_options) -> DataFrame:
    """Return inbound and outbound units per master part and horizon day, filling gaps with zero."""
    return movements.densify_movements(
        StockPlan.from_folder(spark, data_dir, **plan_options)
    )


def attach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the model of each merged part."""
    plan = StockPlan.from_folder(spark, data_dir)
    return parts.join_master_attributes(
        plan.merge_parts(plan.products.select("part_no")).distinct(),
        plan.products,
        "model",
    )


def month_end_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shipments that arrive on the last day of a month."""
    shipments = read_table(spark, data_dir, SHIPMENTS.name)
    return shipments.select(
        "shipment_key", "eta", is_month_end("eta").alias("is_month_end")
    )


def shortage_flag(spark: SparkSession, data_dir: str, **plan_options) -> DataFrame:
    """Return each projected balance with its report emphasis label."""
    projection = project_inventory(
        StockPlan.from_folder(spark, data_dir, **plan_options)
    )
    emphasis_label = emphasis(col("is_short"), col("is_month_end"))
    return projection.select(
        "part_no", "day", "balance", emphasis_label.alias("emphasis")
    )


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merged part's row number in the stock report."""
    return parts.report_order(
        *read_tables(spark, data_dir, PRODUCTS.name, ALIASES, EXCLUSIONS)
    )


def pivot_report(spark: SparkSession, data_dir: str, **plan_options) -> DataFrame:
    """Pivot the projection to one row per part and one column per day."""
    return stock_matrix(StockPlan.from_folder(spark, data_dir, **plan_options))


def format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the stored shipments as display strings."""
    return reshape.format_values(read_table(spark, data_dir, SHIPMENTS.name))


def report_snapshot(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Save a projection under its run timestamp and return the written rows."""
    return save_projection(
        StockPlan.from_folder(spark, data_dir), TableStore(spark, target), run_time
    )


def workbook_sink(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export the order summary as workbooks and count the populated cells in each column."""
    summary = order_summary(
        *read_tables(spark, data_dir, ORDERS.name, PRODUCTS.name, CUSTOMERS.name)
    )
    files = export_summary_workbooks(
        summary, TableStore(spark, target), run_time, order=["line_id"]
    )
    return (
        workbooks.extract_cells(workbooks.scan_workbooks(files))
        .groupBy("header")
        .agg(count("*").alias("cells"))
    )
