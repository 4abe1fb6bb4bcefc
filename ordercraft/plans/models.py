"""Fitted models: discount-margin regression, customer clusters, sales forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordercraft.plans.star import lines_customers_regions, lines_products
from ordercraft.schema import Tables


def discount_margin_regression(t: Tables) -> DataFrame:
    """Per category, the least-squares line of line margin (profit / sales) on
    discount, with R².

    One pass of built-in moment aggregates (merged per task): slope is
    cov(x, y) / var(x), intercept mean(y) - slope mean(x), and R² the squared
    correlation, which equals 1 - SSE/SST for a fitted line.
    """
    joined = lines_products(t, ("sales", "profit", "discount"), ("category",))
    usable = joined.where(F.col("category").isNotNull() & (F.col("sales") > 0)
                          & F.col("profit").isNotNull() & F.col("discount").isNotNull())
    x = F.col("discount").cast("double")
    y = F.col("profit").cast("double") / F.col("sales").cast("double")
    g = (usable.select("category", x.alias("x"), y.alias("y")).groupBy("category")
         .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
              F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
              F.covar_pop("x", "y").alias("_cxy")))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    intercept = F.when(F.col("_vx") > 0, F.col("_my") - slope * F.col("_mx")).otherwise(F.col("_my"))
    r2 = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
                F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return g.select("category", "n", intercept.alias("intercept"), slope.alias("slope"),
                    r2.alias("r2"))


def rfm_features(t: Tables, as_of: dt.date) -> DataFrame:
    """Recency (days), frequency (orders) and monetary (sales) per customer."""
    joined = t.sales_orders.select("customer_id", "order_id", "order_date", "sales").join(
        t.customers.select("customer_id"), "customer_id", "inner")
    return (joined.groupBy("customer_id")
            .agg(F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
                 F.countDistinct("order_id").alias("frequency"),
                 F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("monetary")))


def customer_kmeans_segments(t: Tables, as_of: dt.date, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers on standardised (recency, log frequency, log monetary).

    Spark ML's k-means (k-means|| initialisation, distributed Lloyd steps);
    segments are numbered 0..k-1 by ascending mean monetary value so the
    numbering is stable between runs.
    """
    feats = rfm_features(t, as_of).select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.col("recency_days").cast("double").alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m"))
    vec = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True) \
        .fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster").fit(scaled)
    assigned = model.transform(scaled)
    # One row per cluster: k rows.
    order = (assigned.groupBy("_cluster").agg(F.avg("monetary").alias("_mean"))
             .select("_cluster", (F.dense_rank().over(Window.orderBy("_mean", "_cluster")) - 1)
                     .cast("int").alias("segment")))
    return (assigned.join(order, "_cluster")
            .select("customer_id", "recency_days", "frequency", "monetary", "segment"))


FORECAST_SCHEMA = T.StructType([
    T.StructField("region_name", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("forecast_sales", T.DoubleType()),
    T.StructField("history_months", T.IntegerType()),
])


def _fit_forecast(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        months = pd.to_datetime(pdf["month"])
        idx = (months.dt.year * 12 + months.dt.month).to_numpy()
        t0 = idx.min()
        y = pdf["sales"].astype(float).to_numpy()
        full = np.arange(t0, idx.max() + 1)
        series = np.zeros(len(full))
        series[idx - t0] = y
        tt = full - t0
        moy = (full - 1) % 12
        if len(full) >= 24:
            design = np.column_stack([np.ones(len(full)), tt] + [(moy == m).astype(float) for m in range(1, 12)])
        else:
            design = np.column_stack([np.ones(len(full)), tt])
        coef, *_ = np.linalg.lstsq(design, series, rcond=None)
        future = np.arange(full.max() + 1, full.max() + 1 + horizon)
        ft = future - t0
        fm = (future - 1) % 12
        if design.shape[1] > 2:
            fx = np.column_stack([np.ones(horizon), ft] + [(fm == m).astype(float) for m in range(1, 12)])
        else:
            fx = np.column_stack([np.ones(horizon), ft])
        pred = np.maximum(fx @ coef, 0.0)
        out_months = [dt.date(int((f - 1) // 12), int((f - 1) % 12) + 1, 1) for f in future]
        return pd.DataFrame({"region_name": pdf["region_name"].iloc[0], "month": out_months,
                             "forecast_sales": pred, "history_months": len(full)})
    return fit


def monthly_sales_forecast(t: Tables, horizon: int = 3, history: DataFrame | None = None) -> DataFrame:
    """Sales forecast for the next ``horizon`` months per region.

    Lines are summed per (region, month) by Spark; each region's monthly
    series (one row per month, a few hundred rows at most) is then fitted by
    least squares on a trend plus month-of-year effects in ``applyInPandas``.
    Missing months count as zero sales.
    """
    monthly = history if history is not None else monthly_region_sales(t)
    return (monthly.groupBy("region_name")
            .applyInPandas(_fit_forecast(horizon), schema=FORECAST_SCHEMA))


def monthly_region_sales(t: Tables) -> DataFrame:
    joined = lines_customers_regions(t, ("order_date", "sales"))
    return (joined.groupBy("region_name", F.trunc("order_date", "month").alias("month"))
            .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("sales")))
