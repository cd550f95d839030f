"""Reports that promise an order return their rows in it."""

from skyledger.plans.ancillary import jobs as ancillary
from skyledger.plans.segments import jobs as segments
from skyledger.plans.vouchers import jobs as vouchers


def _non_increasing(values):
    present = [v for v in values if v is not None]
    return all(a >= b for a, b in zip(present, present[1:]))


def test_segment_report_newest_issue_first(spark, tiny_dir):
    rows = segments.segment_sales_report(spark, tiny_dir).select("issue_date").collect()
    assert rows and _non_increasing([r.issue_date for r in rows])


def test_voucher_report_newest_purchase_then_departure(spark, tiny_dir):
    rows = vouchers.voucher_flown_report(spark, tiny_dir).select("purchase_date", "departure_date").collect()
    keys = [r.purchase_date for r in rows]
    assert rows and _non_increasing(keys)
    nulls_seen = False
    for r in rows:
        if r.purchase_date is None:
            nulls_seen = True
        else:
            assert not nulls_seen, "null purchase dates must come last"
    for a, b in zip(rows, rows[1:]):
        if a.purchase_date == b.purchase_date:
            assert b.departure_date is None or (a.departure_date is not None and a.departure_date >= b.departure_date)


def test_monthly_check_ascending(spark, small_dir):
    months = [r.departure_month for r in ancillary.ancillary_monthly_check(spark, small_dir).collect()]
    assert months == sorted(months)
