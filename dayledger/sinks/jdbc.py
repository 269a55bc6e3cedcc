"""The published summary in a relational table, restated in one transaction.

Spark writes the new rows into a staging table in parallel; one transaction on
the database then deletes the window and inserts the staged rows, so readers
see either the old window or the new one.  The transaction itself runs over a
JDBC connection opened in the Spark driver's JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dayledger.model import SUMMARY_COLUMNS, ProcessingWindow
from dayledger.operators.restate import validate_replacement

SUMMARY_TABLE_DDL = """CREATE TABLE {table} (
    business_date DATE NOT NULL,
    status VARCHAR(1024) NOT NULL,
    orders_count BIGINT NOT NULL,
    customers_count BIGINT NOT NULL,
    total_amount DOUBLE PRECISION NOT NULL,
    max_ingested_at TIMESTAMP,
    processed_for_date DATE NOT NULL,
    processed_at TIMESTAMP NOT NULL,
    PRIMARY KEY (business_date, status)
)"""

# For databases that compare text with PAD SPACE semantics (Derby, several
# others), 'paid' and 'paid ' are equal, so the key also holds the length:
# statuses are grouped byte for byte and must stay distinct keys.
PAD_SPACE_SUMMARY_TABLE_DDL = """CREATE TABLE {table} (
    business_date DATE NOT NULL,
    status VARCHAR(1024) NOT NULL,
    orders_count BIGINT NOT NULL,
    customers_count BIGINT NOT NULL,
    total_amount DOUBLE PRECISION NOT NULL,
    max_ingested_at TIMESTAMP,
    processed_for_date DATE NOT NULL,
    processed_at TIMESTAMP NOT NULL,
    status_length INTEGER GENERATED ALWAYS AS (LENGTH(status)),
    PRIMARY KEY (business_date, status, status_length)
)"""

# Column types for tables Spark creates (strings as bounded text, not CLOB).
SUMMARY_COLUMN_TYPES = "status VARCHAR(1024)"


def connect(spark: SparkSession, url: str, properties: dict[str, str] | None = None):
    """A JDBC connection from the driver's JVM (for DDL and transactions)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for name in {table, table.upper(), table.lower()}:
        rs = meta.getTables(None, None, name, None)
        found = rs.next()
        rs.close()
        if found:
            return True
    return False


def ensure_summary_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    pad_space: bool = False,
) -> None:
    """Create the summary table with its key when it does not exist."""
    ddl = PAD_SPACE_SUMMARY_TABLE_DDL if pad_space else SUMMARY_TABLE_DDL
    conn = connect(spark, url, properties)
    try:
        if not table_exists(conn, table):
            stmt = conn.createStatement()
            stmt.executeUpdate(ddl.format(table=table))
            stmt.close()
    finally:
        conn.close()


def write_table(df: DataFrame, url: str, table: str, mode: str, properties: dict[str, str] | None = None) -> None:
    props = dict(properties or {})
    props.setdefault("createTableColumnTypes", SUMMARY_COLUMN_TYPES)
    df.write.jdbc(url, table, mode=mode, properties=props)


def replace_jdbc_window(
    spark: SparkSession,
    fresh: DataFrame,
    url: str,
    table: str,
    window: ProcessingWindow,
    properties: dict[str, str] | None = None,
    pad_space: bool = False,
) -> None:
    """Restate ``window`` in ``table``: delete the window and insert ``fresh`` atomically.

    New rows outside the window or with a repeated key are rejected before
    anything is written.  The table is created with its key when missing
    (``pad_space`` for databases that ignore trailing spaces in comparisons).
    """
    validate_replacement(fresh, window)
    ensure_summary_table(spark, url, table, properties, pad_space)
    stage = f"{table}_STAGE_{uuid.uuid4().hex[:10]}".upper()
    write_table(fresh.select(*SUMMARY_COLUMNS), url, stage, "overwrite", properties)
    cols = ", ".join(SUMMARY_COLUMNS)
    # Spark creates the staging table with quoted (case-kept) column names
    staged_cols = ", ".join(f'"{c}"' for c in SUMMARY_COLUMNS)
    conn = connect(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(
            f"DELETE FROM {table} WHERE business_date BETWEEN {{d '{window.start_iso()}'}} AND {{d '{window.end_iso()}'}}"
        )
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {staged_cols} FROM {stage}")
        conn.commit()
        stmt.executeUpdate(f"DROP TABLE {stage}")
        conn.commit()
        stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The summary table with its columns named as in the summary schema."""
    df = spark.read.jdbc(url, table, properties=dict(properties or {}))
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[df[by_lower[c]].alias(c) for c in SUMMARY_COLUMNS])
