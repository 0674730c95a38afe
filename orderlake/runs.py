"""Standard runs of the reports over a folder of tables.

Each function takes ``(spark, root)``, reads the tables it needs from
``root`` with their declared schemas and returns the report as a lazy
DataFrame. The parameters are those of the half-year close: the run clock is
``RUN_AS_OF`` and the report range ``PERIOD_START`` to ``PERIOD_END``. Jobs
that write tables take their target locations from the caller instead; see
the modules in ``orderlake.plans``. Jobs that persist tables here write
them under a fresh folder of the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.loads import ensure_table, read_target
from orderlake.plans import access, activity, backups, delivery, differentials, history, mart, models, process, products, quality, sales, sketches, staging
from orderlake.sources.schemas import STAGED_LINES
from orderlake.sources.tables import Tables, stream_table
from orderlake.sources.workspace import run_folder
from orderlake.streaming import audit_monitor, documents, order_state, sync

# Run clock of the standard runs: the last wall-clock time of the period.
RUN_AS_OF = "2026-06-30 12:00:00"
PERIOD_START = "2026-01-01"
PERIOD_END = "2026-06-30"
# The one large account used by the single-customer report.
KEY_ACCOUNT_ID = 10003
# Representative of the single-rep report: 0 is the house account.
HOUSE_ACCOUNT_REP_ID = 0
KPI_REP_ID = 3
# Buckets of the staged lines: a few thousand suit a table of many terabytes.
STAGING_BUCKETS = 16


# On-time delivery ------------------------------------------------------------

def otd_detail(spark: SparkSession, root: str) -> DataFrame:
    """Delivery status, signed days of variance and on-time flag of each half-year order with a known customer, newest first."""
    t = Tables(spark, root)
    return delivery.otd_detail(t.sales_orders, t.customers, PERIOD_START, PERIOD_END, as_of=RUN_AS_OF)


def otd_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of status counts, on-time rate, truncated average lateness and revenue over the half-year orders."""
    t = Tables(spark, root)
    return delivery.otd_summary(t.sales_orders, t.customers, PERIOD_START, PERIOD_END, as_of=RUN_AS_OF)


def otd_detail_one_customer(spark: SparkSession, root: str) -> DataFrame:
    """The on-time detail restricted to the key account, the report's optional customer filter."""
    t = Tables(spark, root)
    return delivery.otd_detail(
        t.sales_orders, t.customers, PERIOD_START, PERIOD_END, customer_id=KEY_ACCOUNT_ID, as_of=RUN_AS_OF
    )


def otd_summary_default_range(spark: SparkSession, root: str) -> DataFrame:
    """The on-time summary with no range given: the 30 days before the run date."""
    t = Tables(spark, root)
    return delivery.otd_summary(t.sales_orders, t.customers, as_of=RUN_AS_OF)


def otd_report(spark: SparkSession, root: str) -> DataFrame:
    """The detail result set of the report from April to the run date (end defaulted)."""
    t = Tables(spark, root)
    return delivery.otd_report(t.sales_orders, t.customers, start="2026-04-01", as_of=RUN_AS_OF).detail


def otd_by_month(spark: SparkSession, root: str) -> DataFrame:
    """On-time trend: status counts and rate per calendar month of order date, all orders up to the run time."""
    return delivery.otd_by_month(Tables(spark, root).sales_orders, as_of=RUN_AS_OF)


def otd_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """On-time scorecard per customer over the half year."""
    t = Tables(spark, root)
    return delivery.otd_by_customer(t.sales_orders, t.customers, PERIOD_START, PERIOD_END, as_of=RUN_AS_OF)


def otd_by_rep(spark: SparkSession, root: str) -> DataFrame:
    """On-time scorecard per known sales representative over the half year."""
    t = Tables(spark, root)
    return delivery.otd_by_rep(t.sales_orders, t.sales_reps, PERIOD_START, PERIOD_END, as_of=RUN_AS_OF)


def late_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Undelivered, not cancelled orders past their promise, most overdue first, for expediting."""
    t = Tables(spark, root)
    return delivery.late_order_backlog(t.sales_orders, t.customers, as_of=RUN_AS_OF)


def pending_orders_due_soon(spark: SparkSession, root: str) -> DataFrame:
    """Undelivered orders promised within the next seven days, for delivery planning."""
    return delivery.pending_orders_due_soon(Tables(spark, root).sales_orders, as_of=RUN_AS_OF)


def delivery_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders with impossible or suspicious delivery dates that distort on-time figures."""
    return delivery.delivery_date_anomalies(Tables(spark, root).sales_orders, as_of=RUN_AS_OF)


def delivery_lead_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of order-to-delivery days per rep."""
    return delivery.delivery_lead_time_percentiles(Tables(spark, root).sales_orders)


# Sales KPIs and trends ---------------------------------------------------------

def sales_by_rep(spark: SparkSession, root: str) -> DataFrame:
    """Sales KPIs per representative over the half year."""
    t = Tables(spark, root)
    return sales.sales_by_rep(t.sales_orders, t.sales_reps, PERIOD_START, PERIOD_END)


def sales_by_rep_one_rep(spark: SparkSession, root: str) -> DataFrame:
    """Sales KPIs of the house account (rep 0), the report's rep filter with a real id of 0."""
    t = Tables(spark, root)
    return sales.sales_by_rep(t.sales_orders, t.sales_reps, PERIOD_START, PERIOD_END, HOUSE_ACCOUNT_REP_ID)


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, line revenue, mean unit price and orders per product over the half year, highest revenue first."""
    t = Tables(spark, root)
    return sales.sales_by_product(t.order_details, t.products, t.sales_orders, PERIOD_START, PERIOD_END)


def sales_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Orders, spend, mean order value and last purchase per customer over the half year, highest spend first."""
    t = Tables(spark, root)
    return sales.sales_by_customer(t.customers, t.sales_orders, PERIOD_START, PERIOD_END)


def sales_kpis_report(spark: SparkSession, root: str) -> DataFrame:
    """The rep result set of the KPI report with its default one-month range."""
    t = Tables(spark, root)
    kpis = sales.sales_kpis(
        t.sales_orders, t.sales_reps, t.order_details, t.products, t.customers, sales_rep_id=KPI_REP_ID, as_of=RUN_AS_OF
    )
    return kpis.by_rep


def monthly_sales_by_rep(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per rep and calendar month over the whole history."""
    return sales.monthly_sales_by_rep(Tables(spark, root).sales_orders)


def rep_ranking_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Top three reps by revenue in every month, ties sharing a rank."""
    t = Tables(spark, root)
    return sales.rep_ranking_monthly(t.sales_orders, t.sales_reps)


def running_revenue_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Daily and year-to-date revenue per rep."""
    return sales.running_revenue_ytd(Tables(spark, root).sales_orders)


def moving_average_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Company daily revenue over every calendar day with a trailing seven-day mean."""
    return sales.moving_average_daily_revenue(Tables(spark, root).sales_orders)


def year_over_year_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier, with growth in percent."""
    return sales.year_over_year_sales(Tables(spark, root).sales_orders)


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Lines, quantity and line revenue per cleaned product category."""
    t = Tables(spark, root)
    return sales.category_revenue(t.order_details, t.products)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-revenue products of each cleaned category."""
    t = Tables(spark, root)
    return sales.top_products_per_category(t.order_details, t.products)


def abc_product_classification(spark: SparkSession, root: str) -> DataFrame:
    """ABC class of every product by cumulative share of line revenue."""
    return sales.abc_product_classification(Tables(spark, root).order_details)


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary profile of each customer with 1-to-5 scores, for campaign targeting."""
    t = Tables(spark, root)
    return sales.customer_rfm(t.sales_orders, t.customers, as_of=RUN_AS_OF)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month."""
    return sales.customer_cohort_retention(Tables(spark, root).sales_orders)


def rep_customer_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Customers served by several reps, with the top rep and its share, for territory clean-up."""
    return sales.rep_customer_overlap(Tables(spark, root).sales_orders)


# Data quality ------------------------------------------------------------------

def conform_sales_orders(spark: SparkSession, root: str) -> DataFrame:
    """Conform the orders, write the clean and quarantine tables, return both read back."""
    t = Tables(spark, root)
    conformed = quality.conform_sales_orders(t.sales_orders, t.customers, as_of=RUN_AS_OF)
    out = run_folder(spark, "conform_sales_orders")
    quality.write_conformed(conformed, f"{out}/clean", f"{out}/quarantine")
    clean = spark.read.parquet(f"{out}/clean").withColumn("reason", F.lit(None).cast("string"))
    quarantined = spark.read.parquet(f"{out}/quarantine")
    return clean.unionByName(quarantined).select(*conformed.columns)


def source_key_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated keys and orphan lines of the ERP extract, checked before staging."""
    t = Tables(spark, root)
    return quality.source_key_check(t.source_headers, t.source_lines)


def unknown_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that customer-joined reports drop, so report totals can be reconciled."""
    t = Tables(spark, root)
    return quality.unknown_customer_orders(t.sales_orders, t.customers)


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose order does not exist, per missing order id."""
    t = Tables(spark, root)
    return quality.orphan_order_lines(t.order_details, t.sales_orders)


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order headers without lines, which drop out of product and fact loads."""
    t = Tables(spark, root)
    return quality.orders_without_lines(t.sales_orders, t.order_details)


def order_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose header total differs from the sum of their line totals."""
    t = Tables(spark, root)
    return quality.order_total_mismatch(t.sales_orders, t.order_details)


def line_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose stored total differs from quantity x unit price, with the implied discount."""
    return quality.line_total_mismatch(Tables(spark, root).order_details)


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines stored more than once with identical values."""
    return quality.duplicate_order_lines(Tables(spark, root).order_details)


def duplicate_customer_names(spark: SparkSession, root: str) -> DataFrame:
    """Customers entered more than once under different ids with the same normalised name."""
    return quality.duplicate_customer_names(Tables(spark, root).customers)


def document_total_check(spark: SparkSession, root: str) -> DataFrame:
    """ERP documents whose total differs from the sum of their extracted lines."""
    t = Tables(spark, root)
    return quality.document_total_check(t.source_headers, t.source_lines)


def backdated_documents(spark: SparkSession, root: str) -> DataFrame:
    """ERP documents dated well before lower-numbered ones, which the one-day lookback never stages."""
    return quality.backdated_documents(Tables(spark, root).source_headers)


# Access analytics ----------------------------------------------------------------

# Login of the per-user audit lookup (compared ignoring case).
LOOKUP_LOGIN = "svc\\bi_loader"
LOOKUP_FROM = "2026-06-01 00:00:00"
LOOKUP_TO = "2026-06-08 00:00:00"


def effective_permissions(spark: SparkSession, root: str) -> DataFrame:
    """Allowed or not, per user, object and action, from roles and grants."""
    t = Tables(spark, root)
    return access.effective_permissions(t.role_members, t.permission_grants, t.db_objects)


def object_access_list(spark: SparkSession, root: str) -> DataFrame:
    """Per object and action, users allowed and users blocked only by a deny."""
    t = Tables(spark, root)
    return access.object_access_list(t.role_members, t.permission_grants, t.db_objects)


def denied_access_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Audit events the user's roles do not allow: possible breaches or misconfigured roles."""
    t = Tables(spark, root)
    return access.denied_access_attempts(t.access_audit, t.role_members, t.permission_grants)


def _stored_audit(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_folder(spark, 'access_audit')}/events"
    access.store_audit(Tables(spark, root).access_audit, path)
    return access.read_audit(spark, path)


def audit_lookup_user(spark: SparkSession, root: str) -> DataFrame:
    """Every audit event of one login, compared ignoring case, looked up in the stored audit table."""
    return access.audit_lookup_user(_stored_audit(spark, root), LOOKUP_LOGIN)


def audit_lookup_range(spark: SparkSession, root: str) -> DataFrame:
    """Every audit event in the first week of June, looked up in the stored audit table."""
    return access.audit_lookup_range(_stored_audit(spark, root), LOOKUP_FROM, LOOKUP_TO)


def audit_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct objects per day, login and action."""
    return access.audit_activity_daily(Tables(spark, root).access_audit)


def dormant_privileged_users(spark: SparkSession, root: str) -> DataFrame:
    """Users who may change data but have not used the database for 90 days, for access review."""
    t = Tables(spark, root)
    return access.dormant_privileged_users(
        t.role_members, t.permission_grants, t.db_objects, t.access_audit, as_of=RUN_AS_OF
    )


def unmapped_audit_users(spark: SparkSession, root: str) -> DataFrame:
    """Logins in the audit log that hold no role."""
    t = Tables(spark, root)
    return access.unmapped_audit_users(t.access_audit, t.role_members)


def audit_duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Events logged more than once under different audit ids."""
    return access.audit_duplicate_events(Tables(spark, root).access_audit)


def audit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each login with a 30-minute inactivity gap."""
    return access.audit_sessions(Tables(spark, root).access_audit)


def audit_window_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming monitor over the audit table until drained; return every window's count."""
    out = run_folder(spark, "audit_window_counts")
    query = audit_monitor.start_audit_monitor(audit_monitor.audit_stream(spark, root), f"{out}/windows", f"{out}/checkpoint")
    query.awaitTermination()
    return audit_monitor.current_counts(spark, f"{out}/windows", f"{out}/checkpoint")


# Table history -------------------------------------------------------------------

# Times of the last full snapshot and of the current state for the differential.
DIFF_BASE_AT = "2026-01-01 00:00:00"
DIFF_CURRENT_AT = "2026-04-01 00:00:00"
POINT_IN_TIME = "2026-04-01 00:00:00"
# Since when backups have been taken, and the time to restore.
BACKUPS_STARTED = "2026-04-01 00:00:00"
RESTORE_TARGET = "2026-06-15 13:20:00"


def snapshot_full(spark: SparkSession, root: str) -> DataFrame:
    """Write today's full copy of the orders into its dated partition and read it back."""
    out = run_folder(spark, "snapshot_full")
    return history.snapshot_full(Tables(spark, root).sales_orders, f"{out}/orders", as_of=RUN_AS_OF)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Differential between the change-log states at the last full snapshot and now, stored and read back."""
    changes = Tables(spark, root).order_changes
    diff = history.snapshot_diff_between(changes, DIFF_BASE_AT, DIFF_CURRENT_AT)
    out = run_folder(spark, "snapshot_diff")
    return history.write_diff(diff, f"{out}/diffs", history.snapshot_label(DIFF_BASE_AT), DIFF_CURRENT_AT)


def history_retention(spark: SparkSession, root: str) -> DataFrame:
    """Fold changes older than 30 days into a new base (written with the kept changes); return the base."""
    out = run_folder(spark, "history_retention")
    return history.history_retention(Tables(spark, root).order_changes, out, as_of=RUN_AS_OF)


def backup_policy_run(spark: SparkSession, root: str) -> DataFrame:
    """The backups that the policy keeps at the run time, with their row counts and the steps of a restore to mid-June."""
    out = f"{run_folder(spark, 'backup_policy')}/backups"
    catalog = backups.run_backup_policy(Tables(spark, root).order_changes, out, started=BACKUPS_STARTED, as_of=RUN_AS_OF)
    return backups.with_restore_steps(catalog, RESTORE_TARGET).drop("since")


def order_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every version of every order, for audits and point-in-time joins."""
    return history.order_history_versions(Tables(spark, root).order_changes)


def change_log_validation(spark: SparkSession, root: str) -> DataFrame:
    """Conflicting sequence numbers, clocks running behind and impossible operations in the change log.

    Rows of conflicting sequence numbers are also written to a quarantine folder, away from the archive.
    """
    changes = Tables(spark, root).order_changes
    history.quarantine_seq_conflicts(changes, f"{run_folder(spark, 'change_log_quarantine')}/rows")
    return history.change_log_validation(changes)


def otd_summary_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """The OTD summary of the first quarter as it read on 1 April, from the restored orders."""
    t = Tables(spark, root)
    orders = history.state_at(t.order_changes, POINT_IN_TIME)
    return delivery.otd_summary(orders, t.customers, "2026-01-01", "2026-03-31", as_of=POINT_IN_TIME)


def order_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming order state over the change log until drained; return the current orders."""
    out = run_folder(spark, "order_state")
    query = order_state.start_order_state(
        order_state.change_stream(spark, root), f"{out}/updates", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return order_state.current_orders(spark, f"{out}/updates")


def document_assembly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Put ERP documents together from a stream of headers and one of lines until both are drained; return them all."""
    out = run_folder(spark, "documents")
    headers, lines = (stream_table(spark, root, name) for name in ("source_headers", "source_lines"))
    documents.start_assembly(headers, lines, f"{out}/updates", f"{out}/checkpoint").awaitTermination()
    return documents.current_documents(spark, f"{out}/updates")


# BI mart ---------------------------------------------------------------------------

# Lookback of the initial fact load: ten years, before all history.
BACKFILL_DAYS = 3650


def bi_mart_load(spark: SparkSession, root: str) -> DataFrame:
    """The BI transform into a fresh location: calendar once, then the recent order lines into the fact; return the fact."""
    t = Tables(spark, root)
    return mart.bi_mart_load(t.sales_orders, t.order_details, run_folder(spark, "bi_mart"), as_of=RUN_AS_OF)


def sales_fact_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Initial full load of the fact over the whole order history; return the fact."""
    t = Tables(spark, root)
    return mart.bi_mart_load(
        t.sales_orders, t.order_details, run_folder(spark, "bi_backfill"), as_of=RUN_AS_OF, lookback_days=BACKFILL_DAYS
    )


def _history_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the whole order history, without surrogate ids (for star queries)."""
    t = Tables(spark, root)
    return mart.fact_rows(t.sales_orders, t.order_details, as_of=RUN_AS_OF, lookback_days=BACKFILL_DAYS)


def sales_fact_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """BI star query: the history fact per calendar year and month."""
    return mart.fact_by_calendar(_history_fact(spark, root), mart.date_dimension(spark, as_of=RUN_AS_OF))


def weekday_weekend_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue per day of week with its name and weekend flag."""
    return mart.weekday_weekend_revenue(_history_fact(spark, root), mart.date_dimension(spark, as_of=RUN_AS_OF))


def incremental_sync_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ERP headers into empty staging tables at the run clock; return the staged lines."""
    out = run_folder(spark, "incremental_sync")
    headers_path, lines_path = f"{out}/staged_headers", f"{out}/staged_lines"
    query = sync.incremental_sync(
        sync.header_stream(spark, root),
        Tables(spark, root).source_lines,
        headers_path,
        lines_path,
        f"{out}/checkpoint",
        clock=lambda: RUN_AS_OF,
    )
    query.awaitTermination()
    return staging_lines(spark, lines_path)


def staging_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    ensure_table(spark, lines_path, STAGED_LINES)
    return read_target(spark, lines_path, STAGED_LINES)


# Sketches and models -------------------------------------------------------------

TRAIN_BEFORE = "2026-01-01"


def approx_delivery_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay quartiles and 95th percentile per customer from mergeable quantile sketches."""
    return sketches.approx_delivery_delay_quantiles(Tables(spark, root).sales_orders)


def approx_distinct_customers_by_rep(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per rep and month from HyperLogLog sketches."""
    return sketches.approx_distinct_customers_by_rep(Tables(spark, root).sales_orders)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten products on most order lines, with their line counts."""
    return sketches.approx_top_products(Tables(spark, root).order_details)


def late_delivery_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit a late-delivery model on 2025 and earlier deliveries and score the half year's orders."""
    t = Tables(spark, root)
    return models.late_delivery_risk_model(
        t.sales_orders,
        t.customers,
        run_folder(spark, "late_delivery_risk"),
        train_before=TRAIN_BEFORE,
        score_from=PERIOD_START,
        score_to=PERIOD_END,
    )


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weekly quantity forecast per product for the next four weeks."""
    t = Tables(spark, root)
    return models.product_demand_forecast(t.order_details, t.sales_orders, as_of=RUN_AS_OF)


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """K-means segments of customers by order behaviour, for account management."""
    t = Tables(spark, root)
    return models.customer_segments_kmeans(t.sales_orders, t.customers, as_of=RUN_AS_OF)


# Further reports -----------------------------------------------------------------

def otd_by_category(spark: SparkSession, root: str) -> DataFrame:
    """On-time delivery per cleaned product category over the half year."""
    t = Tables(spark, root)
    return delivery.otd_by_category(
        t.sales_orders, t.order_details, t.products, PERIOD_START, PERIOD_END, as_of=RUN_AS_OF
    )


def late_order_backlog_by_rep(spark: SparkSession, root: str) -> DataFrame:
    """Overdue backlog totals per sales rep at the run time, for expediting."""
    return delivery.late_order_backlog_by_rep(Tables(spark, root).sales_orders, as_of=RUN_AS_OF)


def after_hours_access(spark: SparkSession, root: str) -> DataFrame:
    """Database access outside working hours or at weekends, per login and day."""
    return access.after_hours_access(Tables(spark, root).access_audit)


def customer_reorder_gap(spark: SparkSession, root: str) -> DataFrame:
    """Customers overdue against their own reorder rhythm: no order for three times their median gap."""
    t = Tables(spark, root)
    return sales.customer_reorder_gap(t.sales_orders, t.customers, as_of=RUN_AS_OF)


def calendar_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """The BI calendar with the orders and revenue of each day."""
    return mart.calendar_daily_sales(mart.date_dimension(spark, as_of=RUN_AS_OF), Tables(spark, root).sales_orders)


def flat_sales_extract(spark: SparkSession, root: str) -> DataFrame:
    """One wide table of all order lines with order, customer, rep and product details, for BI tools."""
    t = Tables(spark, root)
    path = f"{run_folder(spark, 'flat_sales')}/lines"
    return mart.flat_sales_extract(t.order_details, t.sales_orders, t.customers, t.sales_reps, t.products, path, as_of=RUN_AS_OF)


def customer_master_merge(spark: SparkSession, root: str) -> DataFrame:
    """Customers entered more than once merged into one id, with their orders moved and totalled."""
    t = Tables(spark, root)
    out = run_folder(spark, "customer_merge")
    return quality.customer_master_merge(t.customers, t.sales_orders, f"{out}/ids", f"{out}/orders")


def grant_usage_review(spark: SparkSession, root: str) -> DataFrame:
    """Use of every granted permission in the last 90 days, so that unused grants can be withdrawn."""
    t = Tables(spark, root)
    return access.grant_usage_review(t.permission_grants, t.role_members, t.access_audit, as_of=RUN_AS_OF)


def otd_against_first_promise(spark: SparkSession, root: str) -> DataFrame:
    """On-time delivery per rep against the date first promised, showing late orders hidden by moving the promise."""
    return history.otd_against_first_promise(Tables(spark, root).order_changes, as_of=RUN_AS_OF)


def price_volume_effects(spark: SparkSession, root: str) -> DataFrame:
    """Why product revenue changed from the first half of 2025 to that of 2026: by quantity or by price."""
    t = Tables(spark, root)
    return sales.price_volume_effects(t.order_details, t.sales_orders, ("2025-01-01", "2025-07-01"), ("2026-01-01", "2026-07-01"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that customers order together, for cross-selling and warehouse placement."""
    return sales.products_bought_together(Tables(spark, root).order_details)


def active_customers_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Active, gained and lost customers per rep on every day of the last year, over trailing 90 days."""
    return activity.active_customers_rolling(Tables(spark, root).sales_orders, "2025-07-01", PERIOD_END)


def rep_kpis_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Rep KPIs of each quarter of the last year and of the whole year, from one stored table of daily totals."""
    t = Tables(spark, root)
    quarters = [("2025-07-01", "2025-09-30"), ("2025-10-01", "2025-12-31"), ("2026-01-01", "2026-03-31"), ("2026-04-01", PERIOD_END)]
    days = activity.store_rep_days(t.sales_orders, f"{run_folder(spark, 'rep_days')}/days")
    return activity.rep_kpis_by_period(days, t.sales_reps, [*quarters, ("2025-07-01", PERIOD_END)])


def order_process_map(spark: SparkSession, root: str) -> DataFrame:
    """Which step follows which in the life of orders, how often and after how long."""
    return process.order_process_map(Tables(spark, root).order_changes)


def undo_faulty_updates(spark: SparkSession, root: str) -> DataFrame:
    """The order table without what the nightly job between 02:00 and 04:00 wrote."""
    return process.undo_faulty_updates(Tables(spark, root).order_changes, f"{run_folder(spark, 'undo_faulty_updates')}/orders")


def reorder_points(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the stock that covers 95 % of all two-week periods of the last year."""
    t = Tables(spark, root)
    return products.reorder_points(t.order_details, t.sales_orders, "2025-06-30", "2026-06-29")


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by quarter, category and rep with all subtotals."""
    t = Tables(spark, root)
    return products.sales_cube(t.order_details, t.sales_orders, t.products)


def least_privilege_roles(spark: SparkSession, root: str) -> DataFrame:
    """Per login, the smallest role that allows what it used in the last 90 days."""
    t = Tables(spark, root)
    return access.least_privilege_roles(t.role_members, t.permission_grants, t.db_objects, t.access_audit, as_of=RUN_AS_OF)


def snapshot_diff_by_checksums(spark: SparkSession, root: str) -> DataFrame:
    """The differential of ``snapshot_diff`` between two stored snapshots, of which only changed buckets of keys are read."""
    changes, out = Tables(spark, root).order_changes, run_folder(spark, "snapshot_checksums")
    for name, at in (("base", DIFF_BASE_AT), ("current", DIFF_CURRENT_AT)):
        differentials.store_with_checksums(history.state_at(changes, at), f"{out}/{name}")
    return differentials.stored_snapshot_diff(spark, f"{out}/base", f"{out}/current")


def line_staging_in_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Stage the lines of all documents up to May and then those of all documents, into a target kept in buckets; return it."""
    t, path = Tables(spark, root), f"{run_folder(spark, 'line_staging')}/lines"
    earlier = t.source_headers.filter(F.col("DocDate") < F.lit("2026-06-01").cast("timestamp_ntz"))
    staging.stage_lines_in_buckets(t.source_lines, earlier, path, as_of="2026-06-01 00:00:00", buckets=STAGING_BUCKETS)
    return staging.stage_lines_in_buckets(t.source_lines, t.source_headers, path, as_of=RUN_AS_OF, buckets=STAGING_BUCKETS)
