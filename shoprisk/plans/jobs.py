"""The two end-to-end jobs: the batch build and the analysis reports.

``run_order_risk_etl`` reads the nine raw tables, cleans and enriches them, scores
every order with both models, and publishes three tables together:

* ``fact_orders_enriched``: one row per order with every attribute, signal and both
  models (its ``risk_score`` / ``risk_band`` are the second model's);
* ``investigation_queue``: every order on the first model, highest score first;
* ``fact_user_risk_weekly``: per account and week, on the first model.

``run_notebook_reports`` reloads the published fact table and computes every trend,
pattern, segment and impact report from it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import unparsed_shipment_times
from ..sources.readers import input_signature
from ..sources.sinks import job_output_root, latest_input_signature, publish_tables, read_published
from . import reports
from .tables import flag_frequencies_of, investigation_queue_of, user_risk_weekly_of
from .workspace import workspace_for

log = logging.getLogger(__name__)

OUTPUT_TABLES = ("fact_orders_enriched", "investigation_queue", "fact_user_risk_weekly")
# Bumped whenever the published tables change shape, so readers never mix layouts.
OUTPUT_LAYOUT = "2"


def default_output_root(spark: SparkSession, root: str) -> str:
    """Where the batch job publishes for a given input folder, under the cluster's shared folder."""
    return job_output_root(spark, "order_risk_etl", f"{root.rstrip('/')}|{OUTPUT_LAYOUT}")


def run_order_risk_etl(spark: SparkSession, root: str, out_root: str | None = None,
                       fmt: str = "parquet", formats: dict[str, str] | None = None) -> DataFrame:
    """Build and publish the three output tables (Parquet, or headed CSV for desktop
    dashboards); returns (output_table, n_rows).  ``formats`` names the inputs that are
    delivered as ``csv``, ``csv_lines``, ``json`` or ``jsonl``."""
    out_root = out_root or default_output_root(spark, root)
    signature = input_signature(spark, root, formats)  # before reading: a change meanwhile makes the run outdated
    ws = workspace_for(spark, root, formats)
    inputs = {r.item: r.n for r in input_report(ws.raw).collect()}
    log.info("order_risk_etl inputs %s", inputs)
    fact = ws.fact
    outputs = {
        "fact_orders_enriched": fact,
        "investigation_queue": investigation_queue_of(fact),
        "fact_user_risk_weekly": user_risk_weekly_of(fact),
    }
    commit = publish_tables(spark, outputs, out_root, fmt=fmt, input_signature=signature)
    log.info("order_risk_etl outputs %s", {r.output_table: r.n_rows for r in commit.collect()})
    return commit.select("output_table", "n_rows")


def input_report(raw: dict[str, DataFrame]) -> DataFrame:
    """(item, n): stored rows per raw table, and shipments whose carrier time did not
    parse, computed in one job."""
    parts = [df.agg(F.count("*").alias("n")).select(F.lit(name).alias("item"), "n") for name, df in raw.items()]
    parts.append(unparsed_shipment_times(raw["shipments"])
                 .select(F.lit("shipments.unparsed_shipment_ts").alias("item"), F.col("n_unparsed").alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_risk_etl(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch job over a folder of raw tables, published under the shared folder."""
    return run_order_risk_etl(spark, root)


def notebook_report_frames(fact: DataFrame) -> dict[str, DataFrame]:
    """Every analysis report, computed from one fact table."""
    tier, new, cod = "shipping_city_tier", "new_user_flag", "cod_flag"
    return {
        "weekly_trends": reports.weekly_trends_of(fact),
        "pattern_discount_new_user": reports.pattern_report(fact, reports.pattern("discount_new_user")),
        "pattern_payment_failures": reports.pattern_report(fact, reports.pattern("payment_failures")),
        "pattern_cod": reports.pattern_report(fact, reports.pattern("cod")),
        "pattern_device_reuse": reports.pattern_report(fact, reports.pattern("device_reuse")),
        "loss_by_city_tier": reports.loss_by(fact, tier, top=3),
        "loss_by_user_type": reports.loss_by(fact, new),
        "loss_by_cod": reports.loss_by(fact, cod),
        "risk_by_city_tier": reports.risk_by(fact, tier, top=3),
        "risk_by_user_type": reports.risk_by(fact, new),
        "risk_by_category": reports.risk_by(fact.where(F.col("top_category").isNotNull()), "top_category", top=3),
        "investigation_table": reports.investigation_table_of(fact),
        "refunded_loss": reports.refunded_loss_of(fact),
        "high_risk_exposure": reports.high_risk_exposure_of(fact),
        "loss_prevented_scenarios": reports.loss_prevented_of(reports.high_risk_exposure_of(fact)),
        "review_cost": reports.review_cost_of(reports.high_risk_exposure_of(fact)),
        "flag_frequencies": flag_frequencies_of(fact),
    }


def run_notebook_reports(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """All reports as one long table: (report, row_json), one row per report row,
    each row's columns as a JSON object."""
    out = None
    for name, df in notebook_report_frames(fact).items():
        one = df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        out = one if out is None else out.unionByName(one)
    return out


def notebook_reports(spark: SparkSession, root: str) -> DataFrame:
    """The whole analysis job: reload the published fact table and produce every report
    from it.  The batch build is published first unless the newest published run was
    built from exactly these inputs (files of the same path, size and time)."""
    out_root = default_output_root(spark, root)
    if latest_input_signature(spark, out_root) != input_signature(spark, root):
        run_order_risk_etl(spark, root, out_root)
    return run_notebook_reports(spark, read_published(spark, out_root, "fact_orders_enriched"))
