"""Shared plumbing for jobs and queries: raw tables, derived layers, work folders."""

from __future__ import annotations

import tempfile
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import conform as C
from retail_marts.operators import marts as M
from retail_marts.operators import quality as Q
from retail_marts.operators.relational import materialize
from retail_marts.sources.store import TableStore, new_work_dir


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only where none is configured.

    On a cluster the folder must be configured (``spark.checkpoint.dir``) on
    shared storage. Only a local-mode session without one gets a fresh
    temporary folder, since all its tasks share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="retail-marts-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return sc.getCheckpointDir()


def work_store(spark: SparkSession, label: str) -> TableStore:
    """A table store in a fresh folder below the checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return TableStore(spark, new_work_dir(spark, label))


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def publish(
    store: TableStore,
    df: DataFrame,
    layer: str,
    name: str,
    checks=None,
    keep_schema: bool = False,
    stage: bool = True,
) -> DataFrame:
    """Check a table's rows, then write it; nothing is written when a check fails.

    With ``stage`` the rows are written before they are checked, so the checks
    do not compute the plan again (see :meth:`TableStore.overwrite_staged`).
    Tables that are plain projections or filters of their input pass
    ``stage=False``: reading the input twice is cheaper than writing a copy.
    """
    if keep_schema:
        store.check_schema(df, layer, name)
    if stage:
        return store.overwrite_staged(df, layer, name, lambda rows: Q.require(checks(rows)) if checks else None)
    if checks:
        Q.require(checks(df))
    return store.overwrite(df, layer, name)


class Layers:
    """Silver and gold DataFrames derived lazily from raw tables.

    ``raw`` maps raw table names to DataFrames; missing ones are read from
    ``folder``. Each derived DataFrame is built once per instance, so the
    marts of one job share their silver inputs. Names in ``reuse``
    (``sales_clean``, ``lines``, ``return_by_product``) are materialised when
    first built, for jobs that read them in several actions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        raw: dict[str, DataFrame] | None = None,
        reuse: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.folder = folder
        self._raw = dict(raw or {})
        self._reuse = set(reuse)

    def _kept(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise ``df`` when the caller said ``name`` is read by several actions."""
        return materialize(df) if name in self._reuse else df

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.folder is None:
                raise KeyError(f"no raw table {name!r} and no folder to read it from")
            self._raw[name] = read_raw(self.spark, self.folder, name)
        return self._raw[name]

    # silver
    @cached_property
    def sales_clean(self) -> DataFrame:
        return self._kept("sales_clean", C.clean_sales(self.raw("sales_raw")))

    @cached_property
    def customers_clean(self) -> DataFrame:
        return C.clean_customers(self.raw("customers_raw"))

    @cached_property
    def products_clean(self) -> DataFrame:
        return C.clean_products(self.raw("products_raw"))

    @cached_property
    def categories_clean(self) -> DataFrame:
        return C.clean_categories(self.raw("categories_raw"))

    @cached_property
    def subcategories_clean(self) -> DataFrame:
        return C.clean_subcategories(self.raw("subcategories_raw"))

    @cached_property
    def product_dimension(self) -> DataFrame:
        return C.product_dimension(self.products_clean, self.subcategories_clean, self.categories_clean)

    @cached_property
    def territories_clean(self) -> DataFrame:
        return C.clean_territories(self.raw("territories_raw"))

    @cached_property
    def returns_clean(self) -> DataFrame:
        return C.clean_returns(self.raw("returns_raw"))

    @cached_property
    def lines(self) -> DataFrame:
        return self._kept("lines", M.sales_line_values(self.sales_clean, self.products_clean))

    # gold, exact decimals
    @cached_property
    def sales_by_month(self) -> DataFrame:
        return M.sales_by_month_exact(self.lines)

    @cached_property
    def product_performance(self) -> DataFrame:
        return M.product_performance_exact(self.lines, self.product_dimension)

    @cached_property
    def category_performance(self) -> DataFrame:
        return M.category_performance_exact(self.product_performance)

    @cached_property
    def customer_totals(self) -> DataFrame:
        return M.customer_totals(self.lines, self.customers_clean)

    @cached_property
    def customer_value(self) -> DataFrame:
        return M.customer_value_exact(self.lines, self.customers_clean)

    @cached_property
    def customer_segments(self) -> DataFrame:
        return M.customer_segments_exact(self.customer_value)

    @cached_property
    def territory_performance(self) -> DataFrame:
        return M.territory_performance_exact(self.lines, self.returns_clean, self.territories_clean)

    @cached_property
    def return_by_product(self) -> DataFrame:
        return self._kept(
            "return_by_product", M.return_by_product(self.sales_clean, self.returns_clean, self.product_dimension)
        )

    @cached_property
    def return_by_category(self) -> DataFrame:
        return M.return_by_category(self.return_by_product)
