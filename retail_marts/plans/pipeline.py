"""The end-to-end job: land sources, build silver, stage gold, gate, publish.

``refresh_marts_job`` runs inside one Spark application:

1. the seven landing jobs write bronze (sales append only new line keys);
2. the silver jobs rebuild the clean tables from bronze, each checked before
   it is written;
3. the eight gold marts are built from silver and written to a staging layer;
4. the quality gate runs its 23 checks over silver and the staged marts and
   writes the report;
5. only if every check passed are the staged marts published to gold;
   otherwise the previously published marts stay and the job raises.

Within each phase the independent steps (the landings, the silver tables,
the mart groups, the publishes) run as concurrent Spark jobs. Silver and
staged gold are read back from their written tables, which cuts the lineage:
the gate's checks and the marts never recompute the deduplication of the raw
sales.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import conform as C
from retail_marts.operators import marts as M
from retail_marts.operators import quality as Q
from retail_marts.plans.context import Layers, publish, work_store
from retail_marts.sources import ingest as I
from retail_marts.sources.store import TableStore

SILVER_TABLES = ("customers_clean", "sales_clean", "product_dimension", "territories_clean", "returns_clean")
GOLD_TABLES = ("sales_by_month", "product_performance", "customer_value", "territory_performance", "return_by_product")
DERIVED_GOLD = {
    "category_performance": "product_performance",
    "customer_segments": "customer_value",
    "return_by_category": "return_by_product",
}
STAGING = "gold_staging"

# Independent steps of one phase run as concurrent Spark jobs, so small
# tables do not leave the cluster idle while they run one after another.
CONCURRENT_JOBS = 8


def run_concurrently(steps: dict[str, Callable[[], object]], workers: int = CONCURRENT_JOBS) -> dict[str, object]:
    """Run independent steps from a thread pool; each may submit Spark jobs.

    Spark schedules jobs from several threads of one application side by
    side. The first failure is raised after every step has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(steps)))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def land_bronze(spark: SparkSession, sources: dict[str, tuple[str, str | None]], store: TableStore) -> dict[str, DataFrame]:
    """Run the seven landing jobs concurrently; ``sources`` maps source name to (path, format)."""

    def step(name):
        job = I.INGEST_JOBS[name]
        path, fmt = sources[name]
        return lambda: job(spark, path, store, fmt)

    return run_concurrently({name: step(name) for name in I.INGEST_JOBS})


def build_silver(layers: Layers, store: TableStore) -> dict[str, DataFrame | None]:
    """Write the silver tables concurrently, each after its own assertions; return them as written.

    A table that fails its assertions is not written and comes back as None.
    """
    # name: (rows, checks, keep schema, stage before checking)
    specs = {
        "customers_clean": (layers.customers_clean, C.customers_clean_checks, False, True),
        "sales_clean": (layers.sales_clean, C.sales_clean_checks, False, True),
        "products_clean": (layers.products_clean, C.products_clean_checks, False, False),
        "categories_clean": (layers.categories_clean, None, True, False),
        "subcategories_clean": (layers.subcategories_clean, None, True, False),
        "product_dimension": (layers.product_dimension, None, False, False),
        "territories_clean": (layers.territories_clean, C.territories_clean_checks, False, False),
        "returns_clean": (layers.returns_clean, C.returns_clean_checks, False, False),
    }

    def step(name):
        df, checks, keep, stage = specs[name]

        def run():
            try:
                return publish(store, df, "silver", name, checks, keep_schema=keep, stage=stage)
            except Q.DataQualityError:
                return None

        return run

    return run_concurrently({name: step(name) for name in specs})


def silver_layers(spark: SparkSession, silver: dict[str, DataFrame]) -> Layers:
    """Layers whose silver tables are the written ones, for building gold from them."""
    layers = Layers(spark)
    for name, df in silver.items():
        layers.__dict__[name] = df
    layers.__dict__["lines"] = M.order_line_values(layers.sales_clean, layers.products_clean)
    return layers


def stage_gold(layers: Layers, store: TableStore) -> dict[str, DataFrame]:
    """Write the eight marts to the staging layer; return them as written.

    Marts derived from another mart are built in the same step as it; the
    steps run concurrently. Shared inputs are resolved first, in this thread.
    """
    for shared in ("sales_clean", "lines", "product_dimension", "customers_clean", "returns_clean", "territories_clean"):
        getattr(layers, shared)

    def write(name, df):
        return store.overwrite(df, STAGING, name)

    by_month = M.sales_by_month_exact(layers.lines, layers.sales_clean)
    steps = {
        "sales_by_month": lambda: {"sales_by_month": write("sales_by_month", M.as_output(by_month))},
        "products": lambda: {
            "product_performance": write("product_performance", M.as_output(layers.product_performance)),
            "category_performance": write("category_performance", M.as_output(layers.category_performance)),
        },
        "customers": lambda: {
            "customer_value": write("customer_value", M.as_output(layers.customer_value)),
            "customer_segments": write("customer_segments", M.as_output(layers.customer_segments)),
        },
        "territories": lambda: {
            "territory_performance": write("territory_performance", M.as_output(layers.territory_performance))
        },
        "returns": lambda: {
            "return_by_product": write("return_by_product", layers.return_by_product),
            "return_by_category": write("return_by_category", layers.return_by_category),
        },
    }
    staged: dict[str, DataFrame] = {}
    for written in run_concurrently(steps).values():
        staged.update(written)
    return staged


def gate_checks(
    spark: SparkSession, silver: dict[str, DataFrame | None], gold: dict[str, DataFrame | None]
) -> list[DataFrame]:
    """The 23 checks over silver and (staged) gold; a missing table fails its checks."""
    checks: list[DataFrame] = []
    exists = "table_exists_and_nonempty"
    for name in SILVER_TABLES:
        if name != "sales_clean":  # counted below, together with its row rules
            checks.append(Q.check_row_count(silver.get(name), f"{exists}:silver.{name}", spark))
    for name in GOLD_TABLES:
        checks.append(Q.check_row_count(gold.get(name), f"{exists}:gold.{name}", spark))

    customers, sales = silver.get("customers_clean"), silver.get("sales_clean")
    dims, territories = silver.get("product_dimension"), silver.get("territories_clean")
    returns = silver.get("returns_clean")

    def unique(df, keys, name):
        return Q.missing_check(spark, name) if df is None else Q.check_unique(df, keys, name)

    checks += [
        unique(customers, ["customer_id"], "customers_unique_key"),
        unique(dims, ["product_id"], "products_unique_key"),
        unique(territories, ["territory_id"], "territories_unique_key"),
        Q.missing_check(spark, "sales_unique_order_line") if sales is None else C.unique_line_check(sales),
    ]
    sales_rules = {
        "sales_no_null_keys": Q.not_null_rule(["product_id", "customer_id", "territory_id"]),
        "sales_positive_quantity": Q.range_rule("order_quantity", lo=0, strict=True),
    }
    sales_exist = f"{exists}:silver.sales_clean"
    checks.append(
        Q.row_checks(sales, sales_rules, nonempty=sales_exist)
        if sales is not None
        else _missing_all(spark, [*sales_rules, sales_exist])
    )
    checks.append(
        Q.row_checks(returns, {"returns_positive_quantity": Q.range_rule("return_quantity", lo=0, strict=True)})
        if returns is not None
        else Q.missing_check(spark, "returns_positive_quantity")
    )
    relations = {
        "sales_products_join": ("product_id", dims),
        "sales_customers_join": ("customer_id", customers),
        "sales_territories_join": ("territory_id", territories),
    }
    present = {name: (key, parent) for name, (key, parent) in relations.items() if sales is not None and parent is not None}
    if present:
        checks.append(Q.check_foreign_keys(sales, present))
    checks += [Q.missing_check(spark, name) for name in relations if name not in present]

    monthly, by_product = gold.get("sales_by_month"), gold.get("return_by_product")
    checks.append(
        Q.row_checks(monthly, {"gold_revenue_nonnegative": Q.range_rule("revenue", lo=0)})
        if monthly is not None
        else Q.missing_check(spark, "gold_revenue_nonnegative")
    )
    checks.append(
        Q.row_checks(by_product, {"gold_return_rate_range": Q.range_rule("return_rate_pct", lo=0, hi=100)})
        if by_product is not None
        else Q.missing_check(spark, "gold_return_rate_range")
    )
    products = silver.get("products_clean")
    if sales is None or products is None or monthly is None:
        checks.append(Q.missing_check(spark, "gold_revenue_reconciles"))
    else:
        checks.append(Q.check_reconciles(M.reconcile_revenue(sales, products, monthly), "gold_revenue_reconciles"))
    return checks


def _missing_all(spark: SparkSession, names: list[str]) -> DataFrame:
    out = Q.missing_check(spark, names[0])
    for n in names[1:]:
        out = out.unionByName(Q.missing_check(spark, n))
    return out


def stage_and_gate(spark: SparkSession, layers: Layers, store: TableStore) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build silver and staged gold, then write the quality report; return the staged marts and the report.

    Raises after writing the report when a check fails. Without all silver
    tables there are no marts, and the report shows both as missing.
    """
    silver = build_silver(layers, store)
    complete = all(df is not None for df in silver.values())
    staged = stage_gold(silver_layers(spark, silver), store) if complete else {}
    return staged, run_gate(spark, silver, staged, store)


def run_gate(spark: SparkSession, silver: dict, gold: dict, store: TableStore) -> DataFrame:
    """Write the quality report to ``gold.quality_results``, then raise if a check failed."""
    return Q.quality_gate(
        gate_checks(spark, silver, gold), lambda report: store.overwrite(report, "gold", "quality_results")
    )


def publish_gold(store: TableStore, staged: dict[str, DataFrame]) -> None:
    """Publish all staged marts or, if a derived one changes its published schema, none."""
    for name in DERIVED_GOLD:
        store.check_schema(staged[name], "gold", name)
    store.overwrite_all(staged, "gold", run_concurrently)


def refresh_marts_job(spark: SparkSession, sources: dict[str, tuple[str, str | None]], store: TableStore) -> DataFrame:
    """Source files to checked, published marts; returns the quality report.

    Raises ``DataQualityError`` after writing the report when a check fails,
    leaving the previously published marts in place.
    """
    land_bronze(spark, sources, store)
    bronze = Layers(
        spark,
        raw={
            "sales_raw": store.read("bronze", "sales_raw"),
            "customers_raw": store.read("bronze", "customers_raw"),
            "products_raw": store.read("bronze", "products_raw"),
            "categories_raw": store.read("bronze", "categories_raw"),
            "subcategories_raw": store.read("bronze", "subcategories_raw"),
            "territories_raw": store.read("bronze", "territories_raw"),
            "returns_raw": store.read("bronze", "returns_raw"),
        },
    )
    staged, report = stage_and_gate(spark, bronze, store)
    publish_gold(store, staged)
    return report


def parquet_sources(folder: str) -> dict[str, tuple[str, str]]:
    """Source paths for landed Parquet copies of the seven sources in ``folder``."""
    base = folder.rstrip("/")
    names = {
        "customers": "customers_raw",
        "sales": "sales_raw",
        "products": "products_raw",
        "categories": "categories_raw",
        "subcategories": "subcategories_raw",
        "territories": "territories_raw",
        "returns": "returns_raw",
    }
    return {k: (f"{base}/{v}.parquet", "parquet") for k, v in names.items()}


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job over the sources in ``folder`` into a fresh table store."""
    store = work_store(spark, "refresh_marts")
    return refresh_marts_job(spark, parquet_sources(folder), store)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold from the raw tables in ``folder`` and gate them.

    Writes the report, raises if any check failed, otherwise returns it.
    """
    store = work_store(spark, "quality_gate")
    return stage_and_gate(spark, Layers(spark, folder), store)[1]
