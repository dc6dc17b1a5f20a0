"""Result tables in an operational database, written over JDBC from ``foreachBatch``.

Each micro-batch is written to a staging table by the executors, then one
transaction on the driver's connection moves it into the target:

* ``upsert_jdbc`` merges absolute rows by key, and deletes keys flagged by
  ``delete_col`` (cleared alerts).  Replaying a batch writes the same values,
  so it is idempotent.
* ``append_jdbc`` inserts the staged rows and records ``(query, batch_id)`` in a
  ledger table in the same transaction, so a re-delivered batch is skipped.

Statements run through the JVM's ``java.sql.DriverManager``, so the database's
JDBC driver jar must be on the Spark classpath.  These helpers need a live
database and are not exercised by the offline tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def _statements(spark, url: str, properties: dict, statements: list[str]) -> list[int]:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        counts = []
        for sql in statements:
            stmt = conn.createStatement()
            try:
                if sql.lstrip().upper().startswith("SELECT"):
                    rs = stmt.executeQuery(sql)
                    counts.append(rs.getInt(1) if rs.next() else 0)
                else:
                    counts.append(stmt.executeUpdate(sql))
            finally:
                stmt.close()
        conn.commit()
        return counts
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _staging(table: str) -> str:
    """A staging table of one batch, so that queries which write to one table never share it."""
    return f"{table}_staging_{uuid.uuid4().hex[:12]}"


def merge_statements(table: str, staging: str, columns: list[str], keys: list[str], flag: str, delete: bool,
                     dialect: str = "merge") -> list[str]:
    """SQL that merges staged rows into ``table`` by ``keys``, deletes those marked by ``flag``, and drops the staging table."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    others, cols = [c for c in columns if c not in keys], ", ".join(columns)
    remove = f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {on} AND s.{flag})"
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in others)
        merge = f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} WHERE NOT {flag} ON DUPLICATE KEY UPDATE {updates}"
    else:
        updates, values = (", ".join(x) for x in ([f"{c} = s.{c}" for c in others], [f"s.{c}" for c in columns]))
        merge = (f"MERGE INTO {table} t USING (SELECT * FROM {staging} WHERE NOT {flag}) s ON ({on}) "
                 f"WHEN MATCHED THEN UPDATE SET {updates} WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})")
    return [remove] * delete + [merge, f"DROP TABLE {staging}"]


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: list[str], properties: dict,
                delete_col: str | None = None, dialect: str = "merge") -> None:
    """Merge ``df`` into ``table`` by ``keys``; ``dialect`` is 'merge' (SQL standard) or 'mysql'."""
    staging, flag = _staging(table), delete_col or "_delete"
    staged = df if delete_col else df.selectExpr("*", "false AS _delete")
    staged.write.jdbc(url, staging, mode="overwrite", properties=properties)
    columns = [c for c in df.columns if c != delete_col]
    _statements(df.sparkSession, url, properties,
                merge_statements(table, staging, columns, keys, flag, delete_col is not None, dialect))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict, query: str, batch_id: int,
                ledger: str = "crowdflow_batches") -> None:
    """Append ``df`` to ``table`` exactly once per ``(query, batch_id)``.

    The ledger table needs columns ``query VARCHAR`` and ``batch_id BIGINT``.
    """
    spark = df.sparkSession
    seen = _statements(spark, url, properties,
                       [f"SELECT COUNT(*) FROM {ledger} WHERE query = '{query}' AND batch_id = {batch_id}"])
    if seen and seen[0]:
        return
    staging = _staging(table)
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    cols = ", ".join(df.columns)
    _statements(spark, url, properties, [
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}",
        f"INSERT INTO {ledger} (query, batch_id) VALUES ('{query}', {batch_id})",
        f"DROP TABLE {staging}",
    ])
