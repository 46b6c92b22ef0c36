"""Runnable jobs: one function per query, each taking ``(spark, source_root)``.

``source_root`` is a folder holding the store's tables as
``<source_root>/<table>.parquet``.  Each job opens the tables it needs, builds
its plan and returns a DataFrame; jobs whose purpose is to store a table
(dimensions, facts, loads, refreshes) write it first and return the stored
rows.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import checks
from starmart.plans import publish as pub
from pyspark.sql import functions as F

from starmart.plans import analytics, catalogue, cleaning, customers, dashboard, deliveries, forecast, recommend, reports, star, warehouse
from starmart.schemas import TABLES
from starmart.sources import dump, landing
from starmart.sources.tables import Sources, read_table, table_path
from starmart.session import checkpoint_root
from starmart.streaming import incremental


def _src(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


# ---------------------------------------------------------------- dashboard reports


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The ten track names with the most sale lines."""
    return reports.top_tracks(_src(spark, root))


def top_tracks_by_units(spark: SparkSession, root: str) -> DataFrame:
    """The ten track names with the most units sold."""
    return reports.top_tracks_by_units(_src(spark, root))


def top_albums(spark: SparkSession, root: str) -> DataFrame:
    """The ten album titles with the most sale lines."""
    return reports.top_albums(_src(spark, root))


def top_tracks_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Top three track names by sale lines within each genre name, ties kept."""
    return reports.top_tracks_per_genre(_src(spark, root))


def revenue_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue per genre name, largest first."""
    return reports.revenue_by_genre(_src(spark, root))


def revenue_by_media_type(spark: SparkSession, root: str) -> DataFrame:
    """Line count and revenue per media type name, largest first."""
    return reports.revenue_by_media_type(_src(spark, root))


def revenue_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue per artist name, largest first."""
    return reports.revenue_by_artist(_src(spark, root))


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Invoice totals per customer country, largest first."""
    return reports.revenue_by_country(_src(spark, root))


def revenue_by_billing_country(spark: SparkSession, root: str) -> DataFrame:
    """Invoice count and totals per billing country, largest first."""
    return reports.revenue_by_billing_country(_src(spark, root))


def revenue_by_employee(spark: SparkSession, root: str) -> DataFrame:
    """Invoice totals per support representative's full name, largest first."""
    return reports.revenue_by_employee(_src(spark, root))


def tracks_per_album(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue tracks per album title, largest first."""
    return reports.tracks_per_album(_src(spark, root))


def weekday_activity(spark: SparkSession, root: str) -> DataFrame:
    """Invoice count and revenue per weekday, Sunday first."""
    return reports.weekday_activity(_src(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Invoice count and revenue per calendar month, in time order."""
    return reports.monthly_revenue(_src(spark, root))


def genre_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue per customer country and genre name."""
    return reports.genre_revenue_by_country(_src(spark, root))


def revenue_rollup_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Invoice revenue by customer country and year with subtotals and a grand total."""
    return reports.revenue_rollup_country_year(_src(spark, root))


def unsold_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue tracks on no invoice line."""
    return reports.unsold_tracks(_src(spark, root))


def playlist_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct and missing member tracks of every playlist."""
    return reports.playlist_summary(_src(spark, root))


def playlist_genre_mix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tracks per genre name in each playlist."""
    return reports.playlist_genre_mix(_src(spark, root))


def quarterly_revenue_star(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue per year and quarter from the wide star."""
    return star.quarterly_revenue_star(_src(spark, root))


# ---------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the declared NOT NULL columns."""
    return checks.check_not_null(_src(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeated primary key values."""
    return checks.check_primary_key(_src(spark, root))


def check_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeated playlist membership pairs."""
    return checks.check_composite_key(_src(spark, root))


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Values longer than their declared maximum length."""
    return checks.check_lengths(_src(spark, root))


def check_links(spark: SparkSession, root: str) -> DataFrame:
    """Null and unmatched references on the eleven links."""
    return checks.check_links(_src(spark, root))


# ---------------------------------------------------------------- star tables


def _publish_star(spark: SparkSession, root: str, namespace: str, table: str) -> DataFrame:
    df = star.STARS[namespace][table](_src(spark, root))
    return pub.publish(df, namespace, table)


def dim_artist(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star.dim_artist."""
    return _publish_star(spark, root, "star", "dim_artist")


def dim_album(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star.dim_album."""
    return _publish_star(spark, root, "star", "dim_album")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star.dim_date."""
    return _publish_star(spark, root, "star", "dim_date")


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star.dim_customers."""
    return _publish_star(spark, root, "star", "dim_customers")


def dim_employees(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star.dim_employees."""
    return _publish_star(spark, root, "star", "dim_employees")


def dim_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star.dim_tracks."""
    return _publish_star(spark, root, "star", "dim_tracks")


def dim_genre(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star.dim_genre."""
    return _publish_star(spark, root, "star", "dim_genre")


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star.fact_sales."""
    return _publish_star(spark, root, "star", "fact_sales")


def compact_dim_artist(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star_compact.dim_artist."""
    return _publish_star(spark, root, "star_compact", "dim_artist")


def compact_dim_album(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star_compact.dim_album."""
    return _publish_star(spark, root, "star_compact", "dim_album")


def compact_dim_track(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star_compact.dim_track."""
    return _publish_star(spark, root, "star_compact", "dim_track")


def compact_dim_genre(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star_compact.dim_genre."""
    return _publish_star(spark, root, "star_compact", "dim_genre")


def compact_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star_compact.dim_customer."""
    return _publish_star(spark, root, "star_compact", "dim_customer")


def compact_dim_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star_compact.dim_invoice."""
    return _publish_star(spark, root, "star_compact", "dim_invoice")


def compact_dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star_compact.dim_employee."""
    return _publish_star(spark, root, "star_compact", "dim_employee")


def fact_invoice_line(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return star_compact.fact_invoice_line."""
    return _publish_star(spark, root, "star_compact", "fact_invoice_line")


# ---------------------------------------------------------------- analytics


def customer_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, revenue and first and last purchase date per customer id."""
    return analytics.customer_purchase_summary(_src(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers by month of first purchase, active per later month."""
    return analytics.customer_cohorts(_src(spark, root))


def customer_current_view(spark: SparkSession, root: str) -> DataFrame:
    """One current record per customer id."""
    return analytics.customer_current_view(_src(spark, root))


def rep_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Customers, invoices and revenue per employee."""
    return analytics.rep_portfolio(_src(spark, root))


def employee_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Reporting-chain status, level and top manager per employee."""
    return analytics.employee_hierarchy(_src(spark, root))


def manager_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Own and downline revenue per employee."""
    return analytics.manager_revenue_rollup(_src(spark, root))


def invoice_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose total differs from the sum of their lines."""
    return analytics.invoice_total_mismatch(_src(spark, root))


def invoice_line_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct invoice lines with conflicting ids flagged."""
    return analytics.invoice_line_dedupe(_src(spark, root))


def conform_invoice_dates(spark: SparkSession, root: str) -> DataFrame:
    """Invoice rows in the canonical schema with calendar dates."""
    return analytics.conform_invoice_dates(_src(spark, root))


def track_co_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of tracks bought on the same invoice."""
    return analytics.track_co_purchase(_src(spark, root))


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct purchasing customers per country."""
    return analytics.approx_distinct_customers_by_country(_src(spark, root))


def approx_invoice_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of invoice totals."""
    return analytics.approx_invoice_total_quantiles(_src(spark, root))


def heavy_hitter_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks on at least one percent of all invoice lines."""
    return analytics.heavy_hitter_tracks(_src(spark, root))


def track_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten tracks new to each customer, from what customers of like taste buy."""
    return recommend.track_recommendations(recommend.purchases(_src(spark, root)))


def playlist_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue of the tracks of each playlist, ranked."""
    return catalogue.playlist_revenue(_src(spark, root))


def track_length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue tracks and sale lines per minute of track length."""
    return catalogue.track_length_buckets(_src(spark, root))


def employee_tenure_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Invoices and revenue per support representative and full years since hiring."""
    return catalogue.employee_tenure_revenue(_src(spark, root))


def revenue_by_composer(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines and revenue per single composer, largest first."""
    return catalogue.revenue_by_composer(_src(spark, root))


# ---------------------------------------------------------------- dashboard views


def report_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top three ranks of each dashboard report with the leader's lead over the next row."""
    return dashboard.report_leaders(_src(spark, root))


def dashboard_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish the six dashboard reports as one long chart-ready table and return it."""
    return pub.publish(dashboard.dashboard_feed(_src(spark, root)), "dashboard", "dashboard_feed")


def star_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Publish both facts and the date dimension, and check the laws that tie them to the reports and sources."""
    return dashboard.star_reconciliation(
        _src(spark, root), fact_sales(spark, root), fact_invoice_line(spark, root), dim_date(spark, root)
    )


# ---------------------------------------------------------------- warehouse runs


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Check the sources, publish both stars, and return rows held per star table."""
    return warehouse.refresh(spark, _src(spark, root))


def staging_retire(spark: SparkSession, root: str) -> DataFrame:
    """Refresh from run-scoped staging copies, then drop that run's staging tables."""
    _, _, retired = warehouse.refresh_with_staging(spark, _src(spark, root), retire=True)
    return retired


# ---------------------------------------------------------------- landed files


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "landing_line"))


def landing_load_all(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed CSV file whole or reject it; store accepted rows; one summary row per file."""
    tagged, summary = warehouse.landed_rows(_landing(spark, root))
    warehouse.store_landed(tagged, summary, pub.source_namespace("landed", root))
    return summary


def csv_load_track(spark: SparkSession, root: str) -> DataFrame:
    """Typed track rows of the landed Track.csv files that load."""
    rows, _ = landing.load_table_files(_landing(spark, root), "track")
    return rows.select("file_name", *TABLES["track"].column_names)


def csv_load_artist(spark: SparkSession, root: str) -> DataFrame:
    """Typed artist rows of the landed Artist.csv files that load (NULL and empty names are null)."""
    rows, _ = landing.load_table_files(_landing(spark, root), "artist")
    return rows.select("file_name", *TABLES["artist"].column_names)


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV values that do not fit their declared column type, per file and column."""
    return landing.type_violations(_landing(spark, root))


def sql_dump_rows(spark: SparkSession, root: str) -> DataFrame:
    """Value tuples of the INSERT statements in landed SQL dumps; typed artist and album rows are stored."""
    checkpoint_root(spark)
    rows = dump.dump_rows(_landing(spark, root)).checkpoint()
    for table in ("artist", "album"):
        pub.publish(dump.typed_dump_rows(rows, table), "landed_dump", table)
    return rows.select("file_name", "table_name", "row_no", "fields")


def invoice_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the invoices of landed invoiceline.csv files to the invoice table and return it."""
    combined = warehouse.append_landed(
        _src(spark, root), _landing(spark, root), ["invoice"], namespace=warehouse.store_namespace(root)
    )
    return combined["invoice"]


def landed_batch_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Append a landed batch to the source tables, then rebuild and publish both stars."""
    return warehouse.landed_batch_refresh(_src(spark, root), _landing(spark, root), warehouse.store_namespace(root))


def dump_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Load the source tables from full SQL dumps, publish both stars, and return the sales fact."""
    return warehouse.build_from_dumps(read_table(spark, root, "dump_line"))


def clean_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine source rows that break declared rules, build both stars from the rest, and count each verdict."""
    return warehouse.clean_build(_src(spark, root), pub.source_namespace("judged", root))


def delivered_sales_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge dated deliveries into the invoice and line tables, then publish and return the line fact over them."""
    return _merge_deliveries(spark, root)


def _merge_deliveries(spark: SparkSession, root: str) -> DataFrame:
    merged, files = deliveries.merged_sales(_src(spark, root), read_table(spark, root, "delivery_line"))
    namespace = pub.source_namespace("merged", root)
    with pub.Release(spark) as release:
        tables = {name: release.write(rows, namespace, name) for name, rows in merged.items()}
        release.write(files, namespace, "delivered_files")
        return release.write(star.line_fact(tables["invoice_line"], tables["invoice"]), "star_compact", "fact_invoice_line")


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return every version of each customer's delivered record."""
    history = deliveries.customer_history(read_table(spark, root, "delivery_line"))
    return pub.publish(history, "star", "dim_customer_history")


def sales_with_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge the deliveries, and publish each sale with the customer record that held on its date."""
    linked = customers.with_customer_version(_merge_deliveries(spark, root), customer_history(spark, root))
    return pub.publish(linked, "star_compact", "fact_sales_history")


# ---------------------------------------------------------------- customers


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """One person id for all customer ids that share an e-mail address or phone number."""
    return customers.customer_identities(read_table(spark, root, "store_customer"))


def customer_data_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Clear the personal data of customers who stopped buying; publish the cleared tables and both customer dimensions."""
    with pub.Release(spark) as release:
        tables = customers.cleared_tables(_src(spark, root))
        stored = {name: release.write(rows, pub.source_namespace("cleared", root), name) for name, rows in tables.items()}
        release.write(star.dim_customers(stored), "star", "dim_customers")
        release.write(star.compact_dim_customer(stored), "star_compact", "dim_customer")
    return stored["store_customer"]


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return the sums of accepted sales by year, country, genre and representative, with every subtotal."""
    src = cleaning.accepted(_src(spark, root))
    cube = customers.sales_cube(star.fact_sales(src), star.dim_customers(src), star.dim_genre(src))
    return pub.publish(cube, "dashboard", "sales_cube")


def country_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected revenue per billing country and month of the coming year, with a trial on the past one."""
    return forecast.country_revenue_forecast(read_table(spark, root, "invoice"))


# ---------------------------------------------------------------- streams


def weekday_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    """Weekday activity kept current from the invoice stream."""
    return incremental.weekday_activity_stream(spark, table_path(root, "invoice"))


def monthly_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue kept current from the invoice stream."""
    return incremental.monthly_revenue_stream(spark, table_path(root, "invoice"))


def country_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer country kept current from the invoice stream."""
    return incremental.country_revenue_stream(spark, table_path(root, "invoice"), table_path(root, "store_customer"))


def fact_invoice_line_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The compact line fact appended batch by batch from the invoice-line stream."""
    return incremental.fact_invoice_line_incremental(spark, table_path(root, "invoice_line"), table_path(root, "invoice"))
