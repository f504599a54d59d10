"""Star schema and mart jobs over a folder of the store's tables.

Every job publishes into a fresh warehouse through validated full refreshes and
returns the published table. The ``*_SQL`` constants state some results in DuckDB
SQL over the store's tables (registered as views under their own names); the tests
compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starvault.config import DEFAULT_LOAD_TS
from starvault.jobs.star_refresh import StarRefresh
from starvault.jobs.star_refresh import fact_revenue_reconcile as _reconcile
from starvault.operators.contracts import violations
from starvault.operators.hierarchy import reporting_chain, teams
from starvault.operators.snapshots import customer_versions, daily_states, snapshot_day
from starvault.plans import marts, star
from starvault.plans.baskets import bought_together
from starvault.plans.invoice_checks import total_mismatches
from starvault.plans.restatement import restated_sales
from starvault.queries.common import LOAD_TS_SQL, scratch_warehouse
from starvault.schemas import CUSTOMER_COLUMNS, STAR_SPECS
from starvault.session import shared_root
from starvault.sinks.warehouse import Warehouse
from starvault.sources.store import StoreSources
from starvault.sources.tables import read_table


def _refresh(spark: SparkSession, root: str, label: str, load_ts=DEFAULT_LOAD_TS,
             warehouse: Warehouse | None = None, analyze: bool = False, typed: bool = True) -> StarRefresh:
    """A star build over the store's tables; statistics only when a job asks for them."""
    wh = warehouse or scratch_warehouse(spark, label)
    return StarRefresh(spark, StoreSources(spark, root, typed=typed), wh, load_ts, analyze=analyze)


def _published(name: str):
    def run(spark: SparkSession, root: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
        return _refresh(spark, root, name, load_ts).table(name)

    run.__name__ = name
    run.__doc__ = f"Validate and publish ``{name}`` from the store's tables; return the published rows."
    return run


dim_customer = _published("dim_customer")
dim_employee = _published("dim_employee")
dim_genre = _published("dim_genre")
dim_track = _published("dim_track")
dim_album = _published("dim_album")
dim_artist = _published("dim_artist")
fact_sales = _published("fact_sales")
mart_sales_by_customer = _published("mart_sales_by_customer")
mart_sales_by_artist = _published("mart_sales_by_artist")
mart_sales_by_artist_corrected = _published("mart_sales_by_artist_corrected")
mart_sales_by_employee = _published("mart_sales_by_employee")
mart_sales_by_employee_corrected = _published("mart_sales_by_employee_corrected")


def fact_sales_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Publish the invoice lines the fact drops, with their reason, whether or not the fact itself would be accepted."""
    refresh = _refresh(spark, root, "fact_sales_rejects")
    s = refresh.src
    rejects = star.fact_sales_rejects(
        s["invoice_line"], s["invoice"], s["track"], s["album"], s["store_customer"]
    )
    refresh.wh.publish(rejects, STAR_SPECS["fact_sales_rejects"], analyze=False)
    return refresh.wh.table("fact_sales_rejects")


def customer_purchase_span(spark: SparkSession, root: str) -> DataFrame:
    """Each published sale with its customer's first and last purchase date."""
    return star.customer_purchase_span(_refresh(spark, root, "purchase_span").table("fact_sales"))


def fact_revenue_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each mart's revenue against the fact's."""
    return _reconcile(_refresh(spark, root, "revenue_reconcile"))


CONTRACT_TABLES = [
    "dim_customer", "dim_employee", "dim_genre", "dim_track", "dim_album", "dim_artist", "fact_sales",
]


def contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of every candidate star table, one row per rule, zeros kept."""
    refresh = _refresh(spark, root, "contract_violations", typed=False)  # count misfits, do not stop at them
    report = None
    for name in CONTRACT_TABLES:
        part = violations(refresh.candidate(name), STAR_SPECS[name], name)
        report = part if report is None else report.unionByName(part)
    return report


def employee_reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's chain of managers up to the top manager, with its depth."""
    shared_root(spark)  # checkpoints of the iteration go to the shared folder
    return reporting_chain(StoreSources(spark, root)["employee"])


def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every customer in the daily extracts, with the days on which it was valid."""
    return customer_versions(read_table(spark, root, "customer_snapshot"))


def job_sales_restatement(
    spark: SparkSession, root: str, day_a: _dt.date = _dt.date(2025, 6, 1), day_b: _dt.date = _dt.date(2025, 6, 7)
) -> DataFrame:
    """All sales credited to the representatives customers had on two days; fails if a day is missing."""
    s, snapshot = StoreSources(spark, root), read_table(spark, root, "customer_snapshot")
    for day in (day_a, day_b):
        snapshot_day(snapshot, day)
    reps = lambda day: daily_states(snapshot.where(F.col("dt") == F.lit(day)))
    sales = star.fact_sales(s["invoice_line"], s["invoice"], s["track"], s["album"], s["store_customer"])
    return restated_sales(sales, reps(day_a), reps(day_b))


def mart_sales_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Sales rolled up the reporting tree: each employee with the whole team below."""
    shared_root(spark)  # checkpoints of the iteration go to the shared folder
    s = StoreSources(spark, root)
    sales = star.fact_sales(s["invoice_line"], s["invoice"], s["track"], s["album"], s["store_customer"])
    return marts.sales_by_team(sales, s["employee"], teams(s["employee"]))


def track_bought_together(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each track, the ``k`` tracks most often bought on the same invoice."""
    s = StoreSources(spark, root)
    return bought_together(s["invoice_line"], s["track"], k)


def invoice_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose billed total differs from the sum of their lines, and lines billed on no invoice."""
    s = StoreSources(spark, root)
    return total_mismatches(s["invoice"], s["invoice_line"])


def job_star_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all eleven star targets; one row per target with its published row count."""
    return _refresh(spark, root, "star_refresh", analyze=True).run()


# --------------------------------------------------------------------------------------
# The same results in DuckDB SQL.
# --------------------------------------------------------------------------------------

DIM_CUSTOMER_SQL = f"""
SELECT customer_id, first_name, last_name, company, address, city, state, country, postal_code,
       phone, fax, email, support_rep_id, {LOAD_TS_SQL} AS created_at
FROM store_customer
"""

DIM_EMPLOYEE_SQL = f"""
SELECT employee_id, last_name, first_name, title, reports_to, birth_date, hire_date, address, city,
       state, country, postal_code, phone, fax, email, {LOAD_TS_SQL} AS created_at
FROM employee
"""

DIM_GENRE_SQL = f"SELECT genre_id, name, {LOAD_TS_SQL} AS created_at FROM genre"

DIM_TRACK_SQL = f"""
SELECT track_id, name, album_id, genre_id, media_type_id, composer,
       CAST(milliseconds AS INTEGER) AS milliseconds, CAST(bytes AS INTEGER) AS bytes,
       CAST(unit_price AS DECIMAL(12,2)) AS unit_price, {LOAD_TS_SQL} AS created_at
FROM track
"""

DIM_ALBUM_SQL = f"SELECT album_id, title, artist_id, {LOAD_TS_SQL} AS created_at FROM album"

DIM_ARTIST_SQL = f"SELECT artist_id, name, {LOAD_TS_SQL} AS created_at FROM artist"

FACT_SALES_REJECTS_SQL = """
SELECT invoice_line_id, invoice_id, track_id, reason FROM (
  SELECT il.invoice_line_id, il.invoice_id, il.track_id,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM invoice i WHERE i.invoice_id = il.invoice_id) THEN 'no_invoice'
      WHEN NOT EXISTS (SELECT 1 FROM track t WHERE t.track_id = il.track_id) THEN 'no_track'
      WHEN NOT EXISTS (SELECT 1 FROM track t JOIN album a ON a.album_id = t.album_id
                       WHERE t.track_id = il.track_id) THEN 'no_album'
      WHEN NOT EXISTS (SELECT 1 FROM invoice i JOIN store_customer c ON c.customer_id = i.customer_id
                       WHERE i.invoice_id = il.invoice_id) THEN 'no_customer'
    END AS reason
  FROM invoice_line il
) WHERE reason IS NOT NULL
"""

_STATE_COLUMNS = ", ".join(CUSTOMER_COLUMNS[1:-1]) + ", CAST(support_rep_id AS BIGINT) AS support_rep_id"

# A customer's state on a day, the extract's neighbouring days, and whether the state is new.
MARKED_STATES_SQL = f"""
WITH days AS (
  SELECT dt, LAG(dt) OVER (ORDER BY dt) AS before, LEAD(dt) OVER (ORDER BY dt) AS next_dt
  FROM (SELECT DISTINCT dt FROM customer_snapshot WHERE dt IS NOT NULL)
),
states AS (
  SELECT DISTINCT ON (customer_id, dt) customer_id, dt, {_STATE_COLUMNS}
  FROM customer_snapshot WHERE customer_id IS NOT NULL AND dt IS NOT NULL ORDER BY customer_id, dt, extracted_at DESC
),
told AS (SELECT s.*, d.before, d.next_dt, ROW({", ".join(CUSTOMER_COLUMNS[1:])}) AS content FROM states s JOIN days d ON d.dt = s.dt)
SELECT * EXCLUDE (before, content),
       NOT COALESCE(LAG(dt) OVER w = before AND LAG(content) OVER w IS NOT DISTINCT FROM content, false) AS is_new
FROM told WINDOW w AS (PARTITION BY customer_id ORDER BY dt)
"""

DIM_CUSTOMER_HISTORY_SQL = f"""
WITH runs AS (
  SELECT *, SUM(is_new::INT) OVER (PARTITION BY customer_id ORDER BY dt) AS version FROM ({MARKED_STATES_SQL})
)
SELECT customer_id, {", ".join(CUSTOMER_COLUMNS[1:])}, valid_from, next_dt AS valid_to, next_dt IS NULL AS is_current
FROM (
  SELECT *, MIN(dt) OVER v AS valid_from, MAX(dt) OVER v AS last_dt FROM runs WINDOW v AS (PARTITION BY customer_id, version)
) WHERE dt = last_dt
"""

JOB_SALES_RESTATEMENT_SQL = """
WITH reps AS (
  SELECT DISTINCT ON (customer_id, dt) customer_id, dt, CAST(support_rep_id AS BIGINT) AS rep
  FROM customer_snapshot ORDER BY customer_id, dt, extracted_at DESC
),
sales AS (
  SELECT i.customer_id, l.unit_price * l.quantity AS amount
  FROM invoice_line l JOIN invoice i ON i.invoice_id = l.invoice_id JOIN track t ON t.track_id = l.track_id
  JOIN album a ON a.album_id = t.album_id JOIN store_customer c ON c.customer_id = i.customer_id
),
credits AS (
  SELECT r.rep, 1 AS a, 0 AS b, amount FROM sales s LEFT JOIN reps r ON r.customer_id = s.customer_id AND r.dt = DATE '2025-06-01'
  UNION ALL
  SELECT r.rep, 0, 1, amount FROM sales s LEFT JOIN reps r ON r.customer_id = s.customer_id AND r.dt = DATE '2025-06-07'
)
SELECT rep AS employee_id, SUM(a) AS sales_a, SUM(b) AS sales_b, SUM(a * amount) AS revenue_a, SUM(b * amount) AS revenue_b
FROM credits GROUP BY rep
"""

MART_SALES_BY_TEAM_SQL = """
WITH RECURSIVE team(employee_id, member_id) AS (
  SELECT employee_id, employee_id FROM employee WHERE employee_id IS NOT NULL
  UNION
  SELECT t.employee_id, e.employee_id FROM team t JOIN employee e ON e.reports_to = t.member_id WHERE e.employee_id IS NOT NULL
),
own AS (
  SELECT c.support_rep_id AS member_id, COUNT(*) AS n, SUM(l.unit_price * l.quantity) AS amount
  FROM invoice_line l JOIN invoice i ON i.invoice_id = l.invoice_id JOIN track t ON t.track_id = l.track_id
  JOIN album a ON a.album_id = t.album_id JOIN store_customer c ON c.customer_id = i.customer_id GROUP BY 1
),
totals AS (
  SELECT t.employee_id, COUNT(*) AS team_size, COALESCE(SUM(o.n), 0) AS sales_count, COALESCE(SUM(o.amount), 0) AS revenue
  FROM team t LEFT JOIN own o ON o.member_id = t.member_id GROUP BY 1
)
SELECT e.employee_id, e.last_name || ' ' || e.first_name AS full_name, t.team_size, t.sales_count, t.revenue
FROM employee e JOIN totals t ON t.employee_id = e.employee_id
"""

TRACK_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT invoice_id, track_id FROM invoice_line WHERE invoice_id IS NOT NULL AND track_id IN (SELECT track_id FROM track)),
counts AS (
  SELECT a.track_id, b.track_id AS other_track_id, COUNT(*) AS invoices
  FROM bought a JOIN bought b ON a.invoice_id = b.invoice_id AND a.track_id <> b.track_id GROUP BY 1, 2
)
SELECT track_id, rank, other_track_id, invoices FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY track_id ORDER BY invoices DESC, other_track_id) AS rank FROM counts
) WHERE rank <= 10
"""

INVOICE_TOTAL_MISMATCHES_SQL = """
WITH sums AS (SELECT invoice_id, SUM(unit_price * quantity) AS lines_total, COUNT(*) AS lines FROM invoice_line GROUP BY 1)
SELECT COALESCE(i.invoice_id, s.invoice_id) AS invoice_id, i.total, COALESCE(s.lines_total, 0) AS lines_total, COALESCE(s.lines, 0) AS lines
FROM (SELECT *, true AS billed FROM invoice) i FULL JOIN sums s ON s.invoice_id = i.invoice_id
WHERE i.billed IS NULL OR i.total IS DISTINCT FROM COALESCE(s.lines_total, 0)
"""

# Walk up the managers one step at a time; stop a walk when it revisits an employee.
EMPLOYEE_REPORTING_CHAIN_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id, reports_to FROM employee WHERE employee_id IS NOT NULL),
p AS (
  SELECT e.employee_id, MAX(m.employee_id) AS parent
  FROM e LEFT JOIN (SELECT DISTINCT employee_id FROM e) m ON m.employee_id = e.reports_to
  GROUP BY e.employee_id
),
walk(employee_id, cur, chain, cyc) AS (
  SELECT employee_id, parent,
         CASE WHEN parent IS NULL THEN CAST([] AS BIGINT[]) ELSE [parent] END,
         COALESCE(parent = employee_id, false)
  FROM p
  UNION ALL
  SELECT w.employee_id, p.parent, list_append(w.chain, p.parent),
         list_contains(w.chain, p.parent) OR p.parent = w.employee_id
  FROM walk w JOIN p ON p.employee_id = w.cur
  WHERE p.parent IS NOT NULL AND NOT w.cyc
)
SELECT employee_id,
       CASE WHEN bool_or(cyc) THEN NULL ELSE COALESCE(arg_max(cur, len(chain)), employee_id) END AS top_manager_id,
       CASE WHEN bool_or(cyc) THEN NULL ELSE CAST(max(len(chain)) AS INTEGER) END AS depth,
       CASE WHEN bool_or(cyc) THEN NULL ELSE arg_max(chain, len(chain)) END AS chain
FROM walk GROUP BY employee_id
"""
