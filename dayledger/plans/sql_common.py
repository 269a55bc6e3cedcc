"""Shared pieces of the DuckDB statements that state what the jobs return.

The statements run over the same tables registered as views under their table
names.  They are written independently of the Spark code and serve as its
test: both must agree row for row.
"""

def typed_day_sql(text: str) -> str:
    """A canonical ``YYYY-MM-DD`` text of a real day as a DATE, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"
    )


def typed_instant_sql(text: str) -> str:
    """A canonical UTC instant text of a real date and time as a TIMESTAMP, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
        f"THEN try_strptime(replace({text}, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END"
    )


def typed_log_cte(source: str = "order_events", name: str = "typed") -> str:
    """The strictly typed log of ``source``: a canonical day of a real date, a
    canonical UTC instant of a real date and time; anything else becomes NULL."""
    return rf"""{name} AS (
    SELECT event_id, order_id, customer_id, status, amount,
           CASE WHEN regexp_full_match(business_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(business_date, '%Y-%m-%d') AS DATE) END AS business_date,
           CASE WHEN regexp_full_match(ingested_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?')
                THEN try_strptime(replace(ingested_at, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END AS ingested_at,
           source_file
    FROM {source}
)"""


TYPED_LOG_CTE = typed_log_cte()

# Exact money total of a group: six-place decimals summed, rounded half-up to cents.
EXACT_TOTAL = "COALESCE(CAST(round(sum(CAST(amount AS DECIMAL(28,6))), 2) AS DOUBLE), 0.0)"


def latest_cte(source: str, name: str = "latest") -> str:
    """Newest row per (order_id, business_date) of ``source``."""
    return f"""{name} AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, business_date
                                     ORDER BY ingested_at DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
        FROM {source}
    ) WHERE rn = 1
)"""


def summary_select(source: str, process_date: str, processed_at: str) -> str:
    """The summary columns of ``source`` grouped by business date and status."""
    return f"""SELECT business_date, status,
       count(DISTINCT order_id) AS orders_count,
       count(DISTINCT customer_id) AS customers_count,
       {EXACT_TOTAL} AS total_amount,
       max(ingested_at) AS max_ingested_at,
       DATE '{process_date}' AS processed_for_date,
       TIMESTAMP '{processed_at}' AS processed_at
FROM {source}
GROUP BY business_date, status"""
