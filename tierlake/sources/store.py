"""Keyed stores (the hot tier and other clusters) as Spark sources.

A :class:`Store` says how Spark reaches a cluster's tables: a data source
format plus the options every read carries (connection settings such as hosts,
port and consistency level). With a keyed-store connector the format is the
connector's and each table is addressed by a ``table`` option; a file-backed
store (a folder of ``<table>.parquet`` datasets) plays the same role offline.

Connection settings travel with each read as reader options, never through
session-wide configuration, so one session can read two clusters with
different settings side by side.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

# Per-read connection settings understood by the keyed-store connector.
HOST_OPTION = "spark.cassandra.connection.host"
PORT_OPTION = "spark.cassandra.connection.port"
READ_CONSISTENCY_OPTION = "spark.cassandra.input.consistency.level"
WRITE_CONSISTENCY_OPTION = "spark.cassandra.output.consistency.level"
TTL_OPTION = "spark.cassandra.output.ttl"
PUSHDOWN_OPTION = "pushdown"

# Consistency levels a read may ask for.
CONSISTENCY_LEVELS = (
    "ANY", "ONE", "TWO", "THREE", "QUORUM", "ALL",
    "LOCAL_QUORUM", "EACH_QUORUM", "LOCAL_ONE",
)


@dataclass(frozen=True)
class Store:
    """How to read (and write) one cluster's tables.

    ``root`` set means a file-backed store: table ``t`` is the dataset
    ``<root>/t.parquet`` read with ``format``. Otherwise the table name and
    ``keyspace`` are passed as options to the connector given by ``format``.
    """

    format: str = "parquet"
    root: str | None = None
    keyspace: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def with_connection(
        self,
        host: str | None = None,
        port: int | str | None = None,
        consistency: str | None = None,
        write_consistency: str | None = None,
        **more: str,
    ) -> Store:
        """A copy whose reads and writes carry these connection settings."""
        opts = dict(self.options)
        if host is not None:
            opts[HOST_OPTION] = str(host)
        if port is not None:
            opts[PORT_OPTION] = str(port)
        for option, wanted in ((READ_CONSISTENCY_OPTION, consistency), (WRITE_CONSISTENCY_OPTION, write_consistency)):
            if wanted is not None:
                if wanted.upper() not in CONSISTENCY_LEVELS:
                    raise ValueError(f"unknown consistency level {wanted!r}")
                opts[option] = wanted.upper()
        opts.update({k: str(v) for k, v in more.items()})
        return replace(self, options=opts)

    def location(self, table: str) -> str:
        if self.root is None:
            raise ValueError("this store is reached through a connector, not a path")
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def table_options(self, table: str) -> dict[str, str]:
        """All options that address ``table``: connection settings plus its name."""
        opts = dict(self.options)
        if self.root is None:
            opts["table"] = table
            if self.keyspace is not None:
                opts["keyspace"] = self.keyspace
        else:
            opts["path"] = self.location(table)
        return opts

    def table(self, spark: SparkSession, table: str, **read_options: str) -> DataFrame:
        """The whole table as the store holds it, with the store's own schema.

        An unreachable store or a missing table raises; it never reads as empty.
        """
        opts = self.table_options(table)
        opts.update({k: str(v) for k, v in read_options.items()})
        return spark.read.format(self.format).options(**opts).load()

    def append(self, df: DataFrame, table: str, ttl_seconds: int | None = None, **write_options: str) -> None:
        """Write ``df`` into ``table`` of this store; with ``ttl_seconds`` the store purges the rows after that time.

        A keyed store applies each row as an upsert by its primary key (a row
        with an existing key replaces the stored values). A file-backed store
        only adds files and purges nothing; :func:`tierlake.sinks.store.upsert_rows`
        gives both the same replace-by-key behaviour.
        """
        opts = self.table_options(table)
        if ttl_seconds is not None:
            opts[TTL_OPTION] = str(ttl_seconds)
        opts.update({k: str(v) for k, v in write_options.items()})
        df.write.format(self.format).mode("append").options(**opts).save()


def file_store(root: str, **options: str) -> Store:
    """A store whose tables are Parquet datasets ``<root>/<table>.parquet``."""
    return Store(format="parquet", root=root, options=dict(options))


def quorum_read_level(replication_factor: int, write_level: str) -> str:
    """The weakest read level whose replicas overlap every acknowledged write.

    A read sees all acknowledged writes when read replicas plus write replicas
    exceed the replication factor (R + W > RF). Only the levels that scale
    with the replication factor (ONE, QUORUM, ALL) are considered.
    """
    needed = {
        "ONE": 1, "LOCAL_ONE": 1, "ANY": 1, "TWO": 2, "THREE": 3,
        "QUORUM": replication_factor // 2 + 1,
        "LOCAL_QUORUM": replication_factor // 2 + 1,
        "EACH_QUORUM": replication_factor // 2 + 1,
        "ALL": replication_factor,
    }
    w = needed[write_level.upper()]
    for level in ("ONE", "QUORUM", "ALL"):
        if needed[level] <= replication_factor and needed[level] + w > replication_factor:
            return level
    return "ALL"
