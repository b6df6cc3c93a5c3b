"""The dashboards of all shops in one run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import dashboards as ops
from vitrine.plans.runs import write_outputs
from vitrine.settings import DEFAULT_AS_OF, DEFAULTS, Settings


def shop_dashboards(lines: DataFrame, shops: DataFrame, products: DataFrame, out_dir: str,
                    as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULTS) -> DataFrame:
    """The executive and sales pages of every active shop, each from the shop's own lines and only
    for the modules it may open. Returns one row per shop.

    ``lines`` are valid sales lines with the ``tenant_id`` of their shop; lines of other shops are
    ignored. The lists behind the pages (pending lines, daily revenue, channel shares, daily
    cohorts, best products) are written to folders below ``out_dir``, each for the shops that may
    see it. The two large aggregations are written once and read by all outputs."""
    spark, entitled = lines.sparkSession, ops.entitled_shops(shops)
    lines = lines.join(entitled.select("tenant_id"), "tenant_id", "left_semi")
    stages = write_outputs({"sku_sums": ops.shop_sku_sums(lines, as_of, settings.short_days),
                            "cohort_days": ops.shop_cohort_days(lines)}, f"{out_dir}/stages")
    sums, days = (spark.read.parquet(stages[name]) for name in ("sku_sums", "cohort_days"))
    skus, share = ops.shop_skus(sums, products), ops.shop_channel_share(sums)

    def seen_by(page: str, df: DataFrame) -> DataFrame:
        return df.join(entitled.where(F.col(page)).select("tenant_id"), "tenant_id", "left_semi")

    outputs = {
        "pending_orders": seen_by("executive", ops.shop_pending_orders(lines)),
        "daily_revenue": seen_by("executive", ops.shop_daily_revenue(lines, as_of, settings.short_days)),
        "channel_share": seen_by("sales", share),
        "daily_cohort": seen_by("sales", ops.shop_daily_cohort(days)),
        "top_margin_products": seen_by("sales", ops.shop_top_margin(skus, products, settings.margin_n)),
        "shop_dashboards": ops.shop_pages(entitled, sums, skus, share, days),
    }
    return spark.read.parquet(write_outputs(outputs, out_dir)["shop_dashboards"])
