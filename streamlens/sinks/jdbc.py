"""JDBC table appends, each streaming batch exactly once."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOADED_BATCHES = "t_loaded_batches"


def _connect(df: DataFrame, url: str, properties: dict[str, str]):
    """A connection of Spark's driver, for short control statements; rows move through the writer."""
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        if key == "driver":
            jvm.java.lang.Class.forName(value)
        props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _exists(conn, table: str) -> bool:
    """Whether the database lists ``table`` (``schema.table`` or ``table``), in its own letter case."""
    about = conn.getMetaData()
    fold = (str.upper if about.storesUpperCaseIdentifiers() else
            str.lower if about.storesLowerCaseIdentifiers() else str)
    schema, _, name = fold(table).rpartition(".")
    return about.getTables(None, schema or None, name, None).next()


def _execute(conn, statement: str) -> None:
    with closing(conn.createStatement()) as s:
        s.executeUpdate(statement)


def _columns(conn, table: str) -> list[str]:
    with closing(conn.createStatement()) as s:
        about = s.executeQuery(f"SELECT * FROM {table} WHERE 1 = 0").getMetaData()
        return [about.getColumnName(i + 1) for i in range(about.getColumnCount())]


def _is_loaded(conn, job: str, batch_id: int) -> bool:
    with closing(conn.prepareStatement(f"SELECT 1 FROM {LOADED_BATCHES} WHERE job = ? AND batch = ?")) as s:
        s.setString(1, job)
        s.setLong(2, batch_id)
        return s.executeQuery().next()


def append_batch(df: DataFrame, url: str, table: str, job: str, batch_id: int,
                 properties: dict[str, str] | None = None, batch_size: int = 1000,
                 num_partitions: int | None = None) -> None:
    """Append one micro-batch of a streaming job to ``table``, once however often it is retried.

    Rows go to a table of their own first.  One transaction then moves them
    to ``table`` and records (``job``, ``batch_id``) in ``t_loaded_batches``;
    a batch recorded there is skipped.  ``job`` names one checkpoint: batch
    numbers start again with a new one, so a new checkpoint needs a new name.
    ``table`` needs no columns beyond those of ``df``; names match in any
    letter case.  ``batch_size`` rows go per JDBC round trip and
    ``num_partitions`` bounds concurrent connections.
    """
    props = dict(properties or {})
    quote = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    with closing(_connect(df, url, props)) as conn:
        if not _exists(conn, LOADED_BATCHES):
            _execute(conn, f"CREATE TABLE {LOADED_BATCHES} (job VARCHAR(500) NOT NULL, batch BIGINT NOT NULL, "
                           "PRIMARY KEY (job, batch))")
        if _is_loaded(conn, job, batch_id):
            return
        if not _exists(conn, table):
            df.limit(0).write.mode("append").jdbc(url=url, table=table, properties=props)
        staged = f"{table}_{uuid.uuid4().hex[:12]}"
        rows = df.coalesce(num_partitions) if num_partitions else df
        try:
            rows.write.option("batchsize", str(batch_size)).jdbc(url=url, table=staged, properties=props)
            own = {c.lower(): c for c in _columns(conn, table)}
            conn.setAutoCommit(False)
            try:
                with closing(conn.prepareStatement(f"INSERT INTO {LOADED_BATCHES} (job, batch) VALUES (?, ?)")) as s:
                    s.setString(1, job)
                    s.setLong(2, batch_id)
                    s.executeUpdate()
                _execute(conn, "INSERT INTO {} ({}) SELECT {} FROM {}".format(
                    table, ", ".join(quote(own[c.lower()]) for c in df.columns),
                    ", ".join(map(quote, df.columns)), staged))
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                conn.setAutoCommit(True)
        finally:
            if _exists(conn, staged):
                _execute(conn, f"DROP TABLE {staged}")


def config_table_writer(url: str, job: str, properties: dict[str, str] | None = None, table: str = "t_config"):
    """A ``foreachBatch`` function loading decoded config rows into
    ``t_config(label, remark, VALUE, voice_value)``; see :func:`append_batch` for ``job``."""
    from streamlens.operators.records import config_rows

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(config_rows(batch), url, table, job, batch_id, properties)
    return write


def alert_table_writer(url: str, job: str, properties: dict[str, str] | None = None, table: str = "t_log_stream"):
    """A ``foreachBatch`` function writing alerts to ``t_log_stream(app_name,
    logs)`` with the logs as one JSON array text; see :func:`append_batch` for ``job``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("app_name", F.to_json("logs").alias("logs"))
        append_batch(rows, url, table, job, batch_id, properties)
    return write
