"""Order histories: later rows never change an earlier order, worked out by hand on a made-up shop."""

import datetime as dt

from pyspark.sql import functions as F

from shoprisk.plans.history import case_files_of, order_device_attribution_of, point_in_time_signals_of
from shoprisk.plans.workspace import workspace_for

T = dt.datetime(2025, 9, 1)
ORDERS = "order_id long, user_id long, session_id long, order_ts timestamp_ntz, coupon_id string, net_amount decimal(18,2), shipping_pincode string"
SESSIONS = "session_id long, user_id long, device_id string, session_ts timestamp_ntz, device string"
PAYMENTS = "payment_id long, order_id long, attempt_ts timestamp_ntz, payment_status string, amount decimal(18,2)"
REFUNDS = "refund_id long, order_id long, refund_ts timestamp_ntz, refund_status string, refund_amount decimal(18,2)"


def hours(n):
    return None if n is None else T + dt.timedelta(hours=n)


def shop(spark):
    orders = [(1, 7, 10, hours(1), "NO_COUPON", None, "400001"), (2, 7, 11, hours(5), "SAVE", None, "400001"),
              (3, 8, None, hours(5), "SAVE", None, "400001"), (4, 7, 12, hours(5), "SAVE", None, None),
              (5, 7, 13, None, "OTHER", None, "400001"), (6, 9, 14, hours(9), "NO_COUPON", None, "400001")]
    sessions = [(10, 7, "d", hours(0), "app"), (11, 7, "d", hours(4), "app"), (12, 7, None, hours(4), "app"),
                (14, 9, "d", hours(8), "web"), (15, 8, "d", hours(5), "web"), (16, 8, "e", hours(6), "web"),
                (17, None, "d", hours(1), "web"), (18, 3, "d", None, "web")]
    payments = [(1, 1, hours(1), "failed", None), (2, 1, hours(2), "failed", None), (3, 1, hours(5), "failed", None),
                (4, 2, hours(4), "success", None)]
    refunds = [(1, 1, hours(4), "rejected", None), (2, 1, hours(5), "approved", None), (3, 3, hours(1), "approved", None)]
    return [spark.createDataFrame(rows, schema) for rows, schema in
            ((orders, ORDERS), (sessions, SESSIONS), (payments, PAYMENTS), (refunds, REFUNDS))]


def test_signals_as_of_the_order(spark):
    got = {r[0]: tuple(r)[1:] for r in point_in_time_signals_of(*shop(spark)).collect()}
    assert got == {
        1: (1, 1, 1, 0, 0, 0),     # a failure at the order's own moment isn't earlier
        2: (2, 2, 2, 1, 2, 1),     # account 8 visits and buys at the same moment, account 7 orders again
        3: (None, 2, 1, 0, 0, 1),  # no visit, so no device
        4: (None, None, 2, 1, 2, 1),
        5: (None,) * 6,
        6: (3, 3, 1, 0, 0, 0),
    }


def test_devices_of_orders_without_a_visit(spark):
    orders, sessions, _, _ = shop(spark)
    got = {r[0]: tuple(r)[1:] for r in order_device_attribution_of(orders, sessions).collect()}
    visit, earlier = ("d", "d", "order visit", 4), (None, "d", "earlier visit", 4)
    assert got == {1: visit, 2: visit, 6: visit, 3: earlier, 4: earlier, 5: (None, None, None, None)}


def test_later_rows_change_no_earlier_order(spark, data_dir):
    ws = workspace_for(spark, f"{data_dir}/sf0.01")
    cut = dt.datetime(2025, 11, 1)

    def earlier(rows, ts):
        return rows.where(F.col(ts).isNull() | (F.col(ts) < cut))

    before = point_in_time_signals_of(earlier(ws.orders, "order_ts"), earlier(ws.sessions, "session_ts"),
                                      earlier(ws.payments, "attempt_ts"), earlier(ws.refunds, "refund_ts"))
    full = point_in_time_signals_of(ws.orders, ws.sessions, ws.payments, ws.refunds)
    assert before.count() > 100
    assert before.subtract(full).count() == 0


def test_case_files_list_events_in_time_order(spark):
    orders, sessions, payments, refunds = shop(spark)
    shipments = spark.createDataFrame([(1, 1, None, "rto"), (2, 1, hours(5), "lost"), (3, 2, hours(5), "lost")],
                                      "shipment_id long, order_id long, shipment_ts timestamp_ntz, shipment_status string")
    held = spark.createDataFrame([(1,), (1,), (5,)], "order_id long")
    rows = case_files_of(held, orders, sessions, payments, shipments, refunds).orderBy("order_id", "seq").collect()
    assert [(r.order_id, r.seq, r.event_type, r.event_id) for r in rows] == [
        (1, 1, "visit", 10), (1, 2, "order", 1), (1, 3, "payment", 1), (1, 4, "payment", 2), (1, 5, "refund", 1),
        (1, 6, "payment", 3), (1, 7, "shipment", 2), (1, 8, "refund", 2), (1, 9, "shipment", 1), (5, 1, "order", 5)]
