"""Invariants of the build: repeating raw rows, changing the case of status and method
texts, or changing the number of shuffle partitions leaves every order's result
unchanged."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shoprisk.plans.workspace import FACT_COLUMNS, RiskWorkspace

TABLES = ["users", "sessions", "shop_orders", "order_items", "payments", "shipments", "refunds", "coupons",
          "products"]
COMPARED = list(FACT_COLUMNS)


def _rounded(v):
    # Sums of doubles depend on the order rows are added in; compare to 9 digits.
    return float(f"{v:.9g}") if isinstance(v, float) else v


def _fact_rows(spark, root):
    ws = RiskWorkspace.from_path(spark, root)
    try:
        return sorted(tuple(_rounded(v) for v in r) for r in ws.fact.select(*COMPARED).collect())
    finally:
        ws.release()


def _copy_tables(src, dest, transform):
    os.makedirs(dest, exist_ok=True)
    for t in TABLES:
        pq.write_table(transform(t, pq.read_table(f"{src}/{t}.parquet")), f"{dest}/{t}.parquet")
    return dest


@pytest.fixture(scope="module")
def baseline(spark, data_dir):
    return _fact_rows(spark, f"{data_dir}/odd")


def test_repeating_every_row_changes_nothing(spark, data_dir, scratch, baseline):
    # Every table stored twice over: the copies come after the originals, as late copies do.
    root = _copy_tables(f"{data_dir}/odd", f"{scratch}/doubled", lambda t, tbl: pa.concat_tables([tbl, tbl]))
    assert _fact_rows(spark, root) == baseline


def test_case_of_status_and_method_text_changes_nothing(spark, data_dir, scratch, baseline):
    upper = {"payments": ["payment_method", "payment_status"], "shipments": ["shipment_status"],
             "refunds": ["refund_status"]}

    def shout(table, tbl):
        for col in upper.get(table, []):
            tbl = tbl.set_column(tbl.schema.get_field_index(col), col, pc.utf8_upper(tbl[col]))
        return tbl

    root = _copy_tables(f"{data_dir}/odd", f"{scratch}/upper", shout)
    assert _fact_rows(spark, root) == baseline


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_shuffle_partitioning_changes_nothing(spark, data_dir, baseline, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert _fact_rows(spark, f"{data_dir}/odd") == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
