"""Totals along the days equal those of the table at the end of each day."""

import datetime

from pyspark.sql import functions as F

from lakemend.plans import history


def test_totals_by_day(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = history.contact_totals_by_day(spark, root).collect()
    days = sorted({r.day for r in rows})
    assert len(days) > 3
    for day in (days[0], days[len(days) // 2], days[-1]):
        table = history.table_as_of(spark, root, f"{day + datetime.timedelta(1)} 00:00:00")
        totals = table.groupBy("CUST_LEVEL").agg(F.count("*"), F.count_if("VIP_FLAG"), F.sum("CREDIT_BAL")).collect()
        assert {tuple(r)[1:] for r in rows if r.day == day} == {tuple(r) for r in totals}
