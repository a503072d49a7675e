"""Every query with a plain-SQL restatement must return the same rows as the SQL,
on the regular data and on the copy with nulls, repeated rows and repeated keys."""

import importlib

import pytest

from compare import assert_same_rows, duck_connection
from shoprisk.plans.reference_sql import available, reference_sql

MODULES = ["shoprisk.plans.tables", "shoprisk.plans.reports", "shoprisk.plans.kpis", "shoprisk.plans.controls",
           "shoprisk.plans.quality", "shoprisk.plans.history", "shoprisk.plans.rings", "shoprisk.plans.coupons", "shoprisk.plans.approx", "shoprisk.plans.learned",
           "shoprisk.streaming.jobs"]


def _query(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


ORDERED = {"investigation_queue"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    con = duck_connection(root)
    assert_same_rows(_query(name)(spark, root), con, reference_sql(name), ordered=name in ORDERED)
