"""Entry points that run one report or job over a folder of Parquet tables.

Each function takes ``(spark, folder)``: ``folder`` holds one ``<table>.parquet`` per table
(``wh_lineitem``, ``taxi_trips_raw`` and so on). The function returns the result as a lazy
DataFrame; jobs that publish tables write them below the session's shared folder
(``spark.checkpoint.dir``) and return what they published, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.cleaning import cleaned_trips, load_trips
from quarry.operators.dedupe import drop_exact_repeats
from quarry.operators.history import order_history
from quarry.operators.integrity import warehouse_integrity
from quarry.plans import analytics, lineitem, models, publish, sales_mart, trip_movements, trip_quality, trips, warehouse
from quarry.plans.customer_segments import segment_customers
from quarry.plans.orders import current_orders, init_order_store, merge_order_changes
from quarry.plans.ride_sharing import sharing_potential
from quarry.plans.stock_allocation import allocate_stock
from quarry.session import new_run_folder
from quarry.sources.catalog import publish_table
from quarry.sources.tables import TableFolder, read_table
from quarry.sources.trip_files import clean_trips_table


def _tables(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


# Warehouse reports with their default parameters.

def pricing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and means of shipped lines per return flag and line status."""
    return warehouse.pricing_summary(_tables(spark, folder))


def min_cost_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Region suppliers offering a part at the region's lowest supply cost."""
    return warehouse.min_cost_supplier(_tables(spark, folder))


def shipping_priority(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue unshipped orders of a market segment."""
    return warehouse.shipping_priority(_tables(spark, folder))


def order_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of a quarter with a late-received line, counted per priority."""
    return warehouse.order_priority(_tables(spark, folder))


def local_supplier_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per nation of a region where customer and supplier share the nation."""
    return warehouse.local_supplier_volume(_tables(spark, folder))


def revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue added in a year had small discounts on small lines not been given."""
    return warehouse.revenue_change(_tables(spark, folder))


def volume_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue shipped between two nations, both directions, per ship year."""
    return warehouse.volume_shipping(_tables(spark, folder))


def market_share(spark: SparkSession, folder: str) -> DataFrame:
    """A nation's yearly share of a part type's revenue in a region."""
    return warehouse.market_share(_tables(spark, folder))


def product_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Profit on parts whose name contains a word, per supplier nation and order year."""
    return warehouse.product_profit(_tables(spark, folder))


def returned_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty customers losing the most revenue to returned lines in a quarter."""
    return warehouse.returned_items(_tables(spark, folder))


def important_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Parts holding a significant fraction of one nation's stock value."""
    return warehouse.important_stock(_tables(spark, folder))


def ship_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Late-received lines of two ship modes, high-priority versus other orders."""
    return warehouse.ship_modes(_tables(spark, folder))


def customer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers have each number of orders."""
    return warehouse.customer_distribution(_tables(spark, folder))


def promotion_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of a month's shipped revenue from promotional parts."""
    return warehouse.promotion_effect(_tables(spark, folder))


def top_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """The suppliers with the greatest shipped revenue in a quarter, ties kept."""
    return warehouse.top_supplier(_tables(spark, folder))


def part_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct eligible suppliers per brand, type and size."""
    return warehouse.part_suppliers(_tables(spark, folder))


def small_quantity_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue lost without the small orders of one brand and container."""
    return warehouse.small_quantity_revenue(_tables(spark, folder))


def large_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders above a total quantity, with their customer."""
    return warehouse.large_orders(_tables(spark, folder))


def discounted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of air-shipped, hand-delivered lines in three bands."""
    return warehouse.discounted_revenue(_tables(spark, folder))


def excess_stock(spark: SparkSession, folder: str) -> DataFrame:
    """A nation's suppliers holding more than half a year's shipments of a part."""
    return warehouse.excess_stock(_tables(spark, folder))


def waiting_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers who alone kept multi-supplier finished orders waiting."""
    return warehouse.waiting_suppliers(_tables(spark, folder))


def sales_opportunity(spark: SparkSession, folder: str) -> DataFrame:
    """Orderless customers with above-average balances, per phone country code."""
    return warehouse.sales_opportunity(_tables(spark, folder))


def report_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each of the 22 warehouse reports returns, in one job."""
    return warehouse.report_row_counts(_tables(spark, folder))


# Trip feed: load rules, cleanup and reports.
RAW_TRIPS = "taxi_trips_raw"
TRIPS_TABLE = "taxi.trips"


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_trips(read_table(spark, folder, RAW_TRIPS))


def trip_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw feed into the typed trips table, then delete zero trips by writing the
    kept rows to a new folder and switching the table to it. Returns the cleaned table."""
    base = new_run_folder(spark, "tables")
    publish_table(load_trips(read_table(spark, folder, RAW_TRIPS)), TRIPS_TABLE, base, mode="overwrite")
    return clean_trips_table(spark, TRIPS_TABLE, base)


def trip_column_check(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded trip values longer than the declared column widths, per rule."""
    return trip_quality.trip_column_check(load_trips(read_table(spark, folder, RAW_TRIPS)))


def trip_load_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw trip column: missing, unparseable and defaulted values."""
    return trip_quality.trip_load_quality(read_table(spark, folder, RAW_TRIPS))


def trip_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip lines occurring more than once, with their copy counts."""
    return trip_quality.exact_duplicates(read_table(spark, folder, RAW_TRIPS))


def avg_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Mean total amount per cleaned trip."""
    return trips.avg_fare(_cleaned(spark, folder))


def fare_range(spark: SparkSession, folder: str) -> DataFrame:
    """Largest and smallest total amount of the cleaned trips."""
    return trips.fare_range(_cleaned(spark, folder))


def top_driver(spark: SparkSession, folder: str) -> DataFrame:
    """The driver licence with the most cleaned trips."""
    return trips.top_driver(_cleaned(spark, folder))


def tips_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip per payment type over the cleaned trips."""
    return trips.tips_by_payment(_cleaned(spark, folder))


def trip_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup hour."""
    return trips.hourly_demand(_cleaned(spark, folder))


def driver_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per licence and pickup day: rides, takings, tips and distance."""
    return trips.driver_daily_summary(_cleaned(spark, folder))


def top_drivers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest licences of each pickup day."""
    return trips.top_drivers_per_day(_cleaned(spark, folder))


def medallion_driver_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per medallion: distinct licences and rides."""
    return trips.medallion_driver_counts(_cleaned(spark, folder))


def trip_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate fare percentiles per payment type (quantile sketch)."""
    return trips.fare_quantiles(_cleaned(spark, folder))


def driver_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct licences per pickup day (HLL sketch)."""
    return trips.driver_count_approx(_cleaned(spark, folder))


def payment_daily_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup day and payment type: trips, takings, tips and share of the day's trips."""
    return trips.payment_daily_mix(_cleaned(spark, folder))


# Warehouse validation and analyses.

def warehouse_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of every not-null, width and key rule, one row per rule."""
    return warehouse_integrity(_tables(spark, folder))


def orders_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with exact repeated rows collapsed to one."""
    return drop_exact_repeats(_tables(spark, folder)["orders"])


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ordering customer: orders, first and last date, total value."""
    return analytics.customer_order_summary(_tables(spark, folder))


def customer_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred customers with the highest lifetime net revenue."""
    return analytics.customer_revenue_rank(_tables(spark, folder))


def distinct_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct ordering customers per nation and year."""
    return analytics.distinct_customers_approx(_tables(spark, folder))


def heavy_hitter_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers shipping at least one percent of all lines."""
    return analytics.heavy_hitter_suppliers(_tables(spark, folder))


def monthly_revenue_running(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per order month and its running total."""
    return analytics.monthly_revenue_running(_tables(spark, folder))


def nation_trade_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped revenue for every supplier and customer nation pair, per year."""
    return analytics.nation_trade_matrix(_tables(spark, folder))


def part_cost_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per part: suppliers and the lowest, highest and mean supply cost."""
    return analytics.part_cost_spread(_tables(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by region, nation and year with subtotals."""
    return analytics.revenue_rollup(_tables(spark, folder))


def ship_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate shipment-to-receipt delay percentiles per ship mode."""
    return analytics.ship_delay_quantiles(_tables(spark, folder))


def supplier_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: lines, late lines and the late share."""
    return analytics.supplier_late_rate(_tables(spark, folder))


def order_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stated total disagrees with their lines' charges, or that have no lines."""
    return analytics.order_total_mismatch(_tables(spark, folder))


def supplier_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The five suppliers with the most revenue in each nation."""
    return analytics.supplier_revenue_rank(_tables(spark, folder))


# Trips of several months together.

def _cleaned_months(spark: SparkSession, folder: str) -> DataFrame:
    months = [read_table(spark, folder, name) for name in ("taxi_trips_raw", "taxi_trips_feb")]
    return cleaned_trips(months[0].unionByName(months[1]))


def driver_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's trips in shifts: span, trips, driving time, distance and takings."""
    return trip_movements.driver_shifts(_cleaned(spark, folder))


def trip_cell_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and takings between all pairs of map cells."""
    return trip_movements.cell_flows(_cleaned_months(spark, folder))


def dropoff_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per map cell: how often and how soon a taxi finds its next passenger after a dropoff there."""
    return trip_movements.dropoff_waits(_cleaned_months(spark, folder))


def taxi_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup day: trips that begin while the same taxi is still on an earlier one."""
    return trip_movements.double_bookings(_cleaned_months(spark, folder))


def trip_sharing_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup hour: trips that could have shared a taxi with another one."""
    return sharing_potential(_cleaned_months(spark, folder), new_run_folder(spark, "ride-sharing"))


def trip_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup day: trips with an impossible speed, or with a distance but no duration."""
    return trip_movements.speed_outliers(_cleaned_months(spark, folder))


# Orders and lineitem publishing.

def orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Publish wh_orders as the orders table, then merge the order change feed into it."""
    t = _tables(spark, folder)
    store = init_order_store(spark, t["orders"], new_run_folder(spark, "orders-store"), "warehouse.orders")
    merge_order_changes(spark, store, t["order_updates"])
    return current_orders(spark, store)


def orders_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past and present state of each order, with the time span in which it held."""
    t = _tables(spark, folder)
    return order_history(t["orders"], t["order_updates"])


def lineitem_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split lineitem into published and quarantined rows; returns the quarantine."""
    return lineitem.quarantine_lineitem(spark, _tables(spark, folder), new_run_folder(spark, "lineitem"))


def lineitem_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write lineitem partitioned by ship month; returns rows per partition."""
    path = new_run_folder(spark, "lineitem-by-month")
    lineitem.write_partitioned_by_ship_month(_tables(spark, folder), path)
    return lineitem.rows_per_ship_month(spark, path)


def warehouse_consistent_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the warehouse rows that keep every rule, quarantine the rest; rows per table and outcome."""
    return publish.publish_consistent(spark, _tables(spark, folder), "warehouse_consistent",
                                      new_run_folder(spark, "consistent-warehouse"))


def sales_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the consistent warehouse, then build one wide sales table from it."""
    run = new_run_folder(spark, "sales-mart")
    publish.publish_consistent(spark, _tables(spark, folder), "sales_source", run)
    return sales_mart.build_sales_mart(spark, publish.published_tables(spark, "sales_source"), "sales.lines", run)


def order_stock_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the consistent warehouse, then share out its stock among open order lines, oldest orders first."""
    run = new_run_folder(spark, "stock-allocation")
    publish.publish_consistent(spark, _tables(spark, folder), "stock_source", run)
    return allocate_stock(publish.published_tables(spark, "stock_source"), run)


# Models.

def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Ordering customers in five segments of similar recency, order count and spending."""
    return segment_customers(_tables(spark, folder), new_run_folder(spark, "customer-segments"))


def tip_amount_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the card-trip tip model on the cleaned trips; held-out metrics."""
    return models.tip_amount_model(_cleaned(spark, folder))[1]


def late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the late-receipt model on the warehouse; held-out metrics."""
    return models.late_delivery_model(_tables(spark, folder))[1]
