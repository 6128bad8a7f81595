"""Serve the five dashboard panels using only the stored gold marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month_label
from tillhouse.marts import dashboard
from tillhouse.marts.revenue import sort_by_revenue
from tillhouse.operators.joins import union_all
from tillhouse.sources.tables import Table

_PANEL_COLUMNS = {
    "sort_position": "long",
    "label": "string",
    "value": "double",
    "share": "double",
    "category": "string",
    "price": "double",
    "sold": "long",
}


def serve_dashboard(
    spark: SparkSession, gold_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Return the kpi, month, category, store and product panels, one row per data point.

    The query is read-only and never scans sales, so cost scales with mart size, not sales history.

    Raises:
        FileNotFoundError: If a mart is missing. An unreadable mart fails the query instead.
    """

    def read_mart(grain: str) -> DataFrame:
        table = Table(spark, f"{gold_dir}/revenue_by_{grain}", file_format=file_format)
        if not table.exists():
            raise FileNotFoundError(f"there is no mart at {table.path}")
        return table.read()

    stores, categories, months, products = map(
        read_mart, ("store", "category", "month", "product")
    )
    kpi_summary = dashboard.build_kpi_summary(stores)
    kpi_values = F.array(*(F.col(name).cast("double") for name in kpi_summary.columns))
    kpis = kpi_summary.select(F.posexplode(kpi_values).alias("index", "figure"))
    index = F.col("index")
    revenue = F.col("total_revenue")
    month = year_month_label(F.col("year"), F.col("period"))
    shares = sort_by_revenue(dashboard.compute_category_share(categories), "category")
    top_products = dashboard.top_products(products)
    detail_cols = ("category", "price", "sold")
    return union_all(
        [
            _build_panel(
                "kpi",
                kpis.withColumn("sort_position", index + 1),
                F.lit(kpi_summary.columns)[index],
                F.col("figure"),
            ),
            _build_panel(
                "month", dashboard.build_monthly_series(months), month, revenue
            ),
            _build_panel("category", shares, F.col("category"), revenue, "share"),
            _build_panel(
                "store", dashboard.rank_stores(stores), F.col("store_name"), revenue
            ),
            _build_panel(
                "product",
                top_products,
                F.col("product"),
                F.col("revenue"),
                *detail_cols,
            ),
        ]
    )


def _build_panel(
    name: str, df: DataFrame, label: Column, value: Column, *extra_cols: str
) -> DataFrame:
    exprs = {"label": label, "value": value} | {
        c: F.col(c) for c in ("sort_position", *extra_cols)
    }
    return df.select(
        F.lit(name).alias("panel"),
        *(
            exprs.get(c, F.lit(None)).cast(dtype).alias(c)
            for c, dtype in _PANEL_COLUMNS.items()
        ),
    )
