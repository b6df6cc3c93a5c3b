"""Spreadsheet exports with the dashboard's Portuguese headers.

Each export is a frame with plain column names plus a header map; the file is
written as one CSV with a header row. The rows are computed and sorted by all
tasks, which write ordered parts; no task handles all rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import display_date
from vitrine.settings import REORDER_LABELS, STRATEGIC_LABELS
from vitrine.sources.storage import SUCCESS_MARKER, committed_attempt, join_files, publish_text, write_once

# Column name -> file header of each export, in file order.
PENDING_HEADERS = [("numero_pedido", "Nº Pedido"), ("valor_rs", "Valor (R$)"), ("status", "Status"),
                   ("data", "Data")]
ABC_HEADERS = [("sku", "SKU"), ("nome_do_produto", "Nome do Produto"), ("preco_custo", "Preço Custo (R$)"),
               ("saldo_em_estoque", "Saldo em Estoque"), ("valor_total_travado", "Valor Total Travado (R$)"),
               ("dias_sem_venda", "Dias sem Venda"), ("classificacao_abc", "Classificação ABC"),
               ("area_status", "Área / Status")]
REPLENISHMENT_HEADERS = [("sku", "SKU"), ("produto", "Produto"), ("estoque_atual", "Estoque Atual"),
                         ("giro_diario", "Giro Diário"), ("dias_de_cobertura", "Dias de Cobertura"),
                         ("status", "Status")]
DEAD_STOCK_HEADERS = [("produto", "Produto"), ("dias_parado", "Dias Parado"), ("custo_unit", "Custo Unit."),
                      ("total_travado", "Total Travado R$")]


def _label(col: str, labels: dict[str, str]) -> F.Column:
    expr = None
    for code, text in labels.items():
        expr = (F.when(F.col(col) == code, F.lit(text)) if expr is None
                else expr.when(F.col(col) == code, F.lit(text)))
    return expr


def pending_orders_export(pending: DataFrame) -> DataFrame:
    """Pending lines (already sorted) with export columns; dates as dd/MM/yyyy."""
    return pending.select(
        F.col("order_id").alias("numero_pedido"), F.col("total").alias("valor_rs"), "status",
        display_date("created_at").alias("data"))


def abc_report_export(status: DataFrame) -> DataFrame:
    """Every strategic-status row, largest tied-up value first."""
    return status.orderBy(F.col("stock_value").desc(), F.col("sku").asc()).select(
        "sku", F.col("product_name").alias("nome_do_produto"), F.col("cost").alias("preco_custo"),
        F.col("on_hand").alias("saldo_em_estoque"), F.col("stock_value").alias("valor_total_travado"),
        F.col("days_without_sale").alias("dias_sem_venda"), F.col("abc").alias("classificacao_abc"),
        _label("strategic_status", STRATEGIC_LABELS).alias("area_status"))


def replenishment_export(plan_named: DataFrame) -> DataFrame:
    """Every plan row, ``ok`` ones included; ``plan_named`` already carries the display name."""
    return plan_named.select(
        "sku", F.col("product_name").alias("produto"), F.col("on_hand").alias("estoque_atual"),
        F.col("daily_qty").alias("giro_diario"), F.col("coverage_days").alias("dias_de_cobertura"),
        _label("reorder_status", REORDER_LABELS).alias("status"))


def dead_stock_export(top: DataFrame) -> DataFrame:
    """The top dead-stock rows in order, without SKU."""
    return top.select(
        F.col("product_name").alias("produto"), F.col("days_without_sale").alias("dias_parado"),
        F.col("cost").alias("custo_unit"), F.col("stock_value").alias("total_travado"))


def write_rows(df: DataFrame, base: str) -> DataFrame:
    """Write the rows of ``df`` once below ``base``; returns them as written, in the same order."""
    path = write_once(df.withColumn("_position", F.monotonically_increasing_id()), base)
    return df.sparkSession.read.parquet(path).orderBy("_position").drop("_position")


def write_single_csv(df: DataFrame, headers: list[tuple[str, str]], base: str) -> str:
    """Write the ordered ``df`` as one CSV file with the given header row below ``base``; returns the
    folder. All tasks sort and write ordered parts; the file system then joins them."""
    spark = df.sparkSession
    done = committed_attempt(spark, base)
    if done is not None:
        return done
    parts = write_once(df.select(*[name for name, _ in headers]), f"{base}/parts", fmt="csv",
                       options={"header": "false", "encoding": "UTF-8", "escape": '"'})
    target = f"{base}/attempt-{uuid.uuid4().hex}"
    join_files(spark, ",".join(header for _, header in headers) + "\n", parts, f"{target}/export.csv")
    publish_text(spark, f"{target}/{SUCCESS_MARKER}", "")
    return target
