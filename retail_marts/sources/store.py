"""Layered Parquet tables: bronze, silver and gold under one root folder.

A table lives at ``<root>/<layer>/<name>``. The root must be shared storage
that every executor can reach (HDFS, an object store, a shared mount) and be
dedicated to this store: overwrites replace a table's folder. Optionally each
table is also registered in the session catalog as ``<layer>.<name>`` so SQL
users can query it by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_marts.operators.relational import materialize

LAYERS = ("bronze", "silver", "gold")


class SchemaMismatchError(ValueError):
    """A keep-schema overwrite was given columns or types the table does not have."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Work folders for jobs are taken below it. Raises when it is not set: a
    machine-local temporary folder would not be visible to other executors.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/retail_marts/{label}-{uuid.uuid4().hex[:12]}"


def create_layers(spark: SparkSession, names: tuple[str, ...] = LAYERS) -> None:
    """Create the catalog schemas for the layers, if they do not exist."""
    for name in names:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")


def _same_schema(a, b) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


class TableStore:
    """Bronze, silver and gold tables under one root folder.

    Without a catalog, a table is the folder ``<root>/<layer>/<name>`` and an
    overwrite replaces its files in place. With ``register_in_catalog=True``
    every overwrite writes a fresh version folder below that path and then
    points the catalog table ``<layer>.<name>`` at it in one catalog update:
    readers by name see the old rows or the new ones, never a half-written
    table, and a failed write leaves the previous version in place. Read such
    tables by name (or with :meth:`read`), not by the base path.
    """

    def __init__(self, spark: SparkSession, root: str, register_in_catalog: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register_in_catalog = register_in_catalog
        if register_in_catalog:
            create_layers(spark)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    @staticmethod
    def _qualified(layer: str, name: str) -> str:
        return f"`{layer}`.`{name}`"

    def exists(self, layer: str, name: str) -> bool:
        if self.register_in_catalog:
            return self.spark.catalog.tableExists(f"{layer}.{name}")
        # A folder without readable files exists too: a broken table is an error, not a missing one.
        return self._path_exists(self.path(layer, name))

    def _path_exists(self, location: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def is_whole(self, layer: str, name: str) -> bool:
        """Whether the table exists and its last overwrite ran to its end.

        Spark marks a finished write with a ``_SUCCESS`` file, and an overwrite
        removes the old one first. Where such marks are switched off no table
        counts as whole.
        """
        return self.exists(layer, name) and self._path_exists(f"{self.location(layer, name)}/_SUCCESS")

    def read(self, layer: str, name: str) -> DataFrame:
        """A table by layer and name (the Spark equivalent of ``spark.table``)."""
        if self.register_in_catalog:
            return self.spark.table(self._qualified(layer, name))
        return self.spark.read.parquet(self.path(layer, name))

    def schema_of(self, layer: str, name: str):
        return self.read(layer, name).schema if self.exists(layer, name) else None

    def location(self, layer: str, name: str) -> str:
        """The folder holding the table's current rows."""
        if not self.register_in_catalog:
            return self.path(layer, name)
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._qualified(layer, name)}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def replaced_versions(self, layer: str, name: str) -> list[str]:
        """Folders with earlier rows of a catalog table, which no longer belong to it.

        The store deletes none, since a reader may still be at work in them. Rows
        removed for legal reasons are gone only once these folders are.
        """
        if not self.register_in_catalog or not self.exists(layer, name):
            return []
        base = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        files = base.getFileSystem(self.spark._jsc.hadoopConfiguration())
        current = self.location(layer, name).rsplit("/", 1)[-1]
        found = [status.getPath() for status in files.listStatus(base) if status.isDirectory()]
        return sorted(path.toString() for path in found if path.getName().startswith("v-") and path.getName() != current)

    def _point(self, layer: str, name: str, folder: str, schema) -> None:
        """Make the catalog table read ``folder``: one catalog update."""
        qualified = self._qualified(layer, name)
        create_layers(self.spark, (layer,))
        if self.spark.catalog.tableExists(f"{layer}.{name}"):
            if _same_schema(self.spark.table(qualified).schema, schema):
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folder}'")
            else:
                # External table: dropping the catalog entry keeps every version's files.
                self.spark.sql(f"DROP TABLE {qualified}")
                self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{folder}'")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{folder}'")
        self.spark.catalog.refreshTable(f"{layer}.{name}")

    def _new_version(self, layer: str, name: str) -> str:
        return f"{self.path(layer, name)}/v-{uuid.uuid4().hex}"

    def overwrite(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace the table's rows; the new rows may bring a new schema."""
        if self.register_in_catalog:
            version = self._new_version(layer, name)
            df.write.parquet(version)
            self._point(layer, name, version, df.schema)
            return self.read(layer, name)
        df.write.mode("overwrite").parquet(self.path(layer, name))
        # The schema is known: reading it back needs no footer scan.
        return self.spark.read.schema(df.schema).parquet(self.path(layer, name))

    def overwrite_staged(
        self, df: DataFrame, layer: str, name: str, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Replace the table's rows once the new ones are written in full and ``check`` has let them pass.

        The new rows may be worked out from the present ones. If ``check``
        raises, the table stays as it is. With a catalog the checked files become
        the table, so the rows are written once; so do those of a table that does
        not exist yet. Otherwise they are first written to a copy below the
        checkpoint folder.
        """
        if not self.register_in_catalog and not self.exists(layer, name):
            return self._first_rows(df, layer, name, check)
        if not self.register_in_catalog:
            staged = materialize(df)
            if check:
                check(staged)
            return self.overwrite(staged, layer, name)
        version = self._new_version(layer, name)
        df.write.parquet(version)
        if check:
            check(self.spark.read.schema(df.schema).parquet(version))
        self._point(layer, name, version, df.schema)
        return self.read(layer, name)

    def _first_rows(self, df: DataFrame, layer: str, name: str, check: Callable[[DataFrame], None] | None) -> DataFrame:
        """Write a new table beside its place, and move it there once ``check`` has let it pass."""
        staged = f"{self.root}/{layer}/_{name}-{uuid.uuid4().hex}"  # readers of the layer skip such a name
        df.write.parquet(staged)
        if check:
            check(self.spark.read.schema(df.schema).parquet(staged))
        source, target = (self.spark._jvm.org.apache.hadoop.fs.Path(p) for p in (staged, self.path(layer, name)))
        if self.exists(layer, name) or not source.getFileSystem(self.spark._jsc.hadoopConfiguration()).rename(source, target):
            return self.overwrite(self.spark.read.schema(df.schema).parquet(staged), layer, name)
        return self.spark.read.schema(df.schema).parquet(self.path(layer, name))

    def overwrite_all(self, tables: dict[str, DataFrame], layer: str, run: Callable[[dict], dict]) -> None:
        """Replace several tables of a layer; ``run`` executes the named writes.

        With a catalog every new version is written before the first table is
        pointed at its own, so a failed write changes none of them.
        """
        if not self.register_in_catalog:
            run({name: lambda n=name, df=df: self.overwrite(df, layer, n) for name, df in tables.items()})
            return
        versions = {name: self._new_version(layer, name) for name in tables}
        run({name: lambda n=name, df=df: df.write.parquet(versions[n]) for name, df in tables.items()})
        for name, df in tables.items():
            self._point(layer, name, versions[name], df.schema)

    def check_schema(self, df: DataFrame, layer: str, name: str) -> None:
        """Raise ``SchemaMismatchError`` if columns or types differ from the table's, if it exists."""
        old = self.schema_of(layer, name)
        if old is not None and not _same_schema(old, df.schema):
            raise SchemaMismatchError(
                f"{layer}.{name} has columns {old.simpleString()}, "
                f"refusing to replace them with {df.schema.simpleString()}"
            )

    def overwrite_keep_schema(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace the table's rows, rejecting columns or types that differ from it."""
        self.check_schema(df, layer, name)
        return self.overwrite(df, layer, name)

    def append_new_keys(self, df: DataFrame, layer: str, name: str, keys: list[str]) -> int:
        """Append the rows whose key is not yet in the table; return how many landed.

        Keys match null-safely (NULL equals NULL). Into a missing table every
        row lands, repeats included; rows sharing a new key all land; nothing
        is written when no key is new, so a rerun on the same input appends
        nothing. The anti join reads only the key columns of the table.
        """
        if not self.exists(layer, name):
            rows = df
        else:
            target_keys = self.read(layer, name).select(*[F.col(k).alias(f"_t_{k}") for k in keys])
            cond = [df[k].eqNullSafe(target_keys[f"_t_{k}"]) for k in keys]
            # Looking for a first row and writing them all would each run the join.
            rows = materialize(df.join(target_keys, cond, "left_anti"))
        return self.append_rows(rows, layer, name)

    def append_rows(self, df: DataFrame, layer: str, name: str) -> int:
        """Append rows as they are; nothing is written when there are none."""
        if df.isEmpty():
            return 0
        counted = Observation()
        rows = df.observe(counted, F.count(F.lit(1)).alias("rows"))  # counts while it writes
        if self.register_in_catalog and not self.exists(layer, name):
            version = self._new_version(layer, name)
            rows.write.parquet(version)
            self._point(layer, name, version, rows.schema)
        else:
            rows.write.mode("append").parquet(self.location(layer, name))
            if self.register_in_catalog:
                self.spark.catalog.refreshTable(f"{layer}.{name}")
        return counted.get["rows"]

    def write_partitioned(self, df: DataFrame, layer: str, name: str, cols: list[str]) -> DataFrame:
        """Replace the table with one folder per value of ``cols``, read back by path.

        A filter on a partition column then reads only the matching folders.
        NULL values get their own folder and read back as NULL.
        """
        path = self.path(layer, name)
        # Rebalanced by value: few files each, and a large value is split over several.
        df.hint("rebalance", *cols).write.mode("overwrite").partitionBy(*cols).parquet(path)
        # Partition columns come back after the data columns, typed as written
        # rather than by inference from the folder names.
        data_cols = [f for f in df.schema.fields if f.name not in cols]
        part_cols = [df.schema[c] for c in cols]
        schema = StructType(data_cols + part_cols)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)
