"""Monthly rate-feed health on built fetches and rate records."""

import datetime as dt

from salesmith.operators.quality import rate_feed_health

CHECKED = "FetchId long, FetchedAt timestamp_ntz, reason string"
RATES = "fetch_id long, position int, rate_date date, gbp_thb double"


def test_coverage_and_rejections(spark):
    t = dt.datetime
    checked = spark.createDataFrame(
        [
            (1, t(2024, 1, 1, 6), None),
            (2, t(2024, 1, 2, 6), "http_status"),
            (3, t(2024, 1, 3, 6), None),
            (4, t(2024, 2, 1, 6), "not_json"),  # February has only a failed fetch
            (5, t(2024, 2, 2, 6), "empty"),
        ],
        CHECKED,
    )
    rates = spark.createDataFrame(
        [
            (1, 0, dt.date(2024, 1, 1), 44.0),
            (1, 1, dt.date(2024, 1, 1), 44.5),  # a second record for the same day counts once
            (3, 0, dt.date(2024, 1, 2), None),  # a record without a rate leaves its day uncovered
            (3, 1, dt.date(2024, 1, 3), 45.0),
            (3, 2, dt.date(2023, 12, 31), 43.0),  # carried back into a month with no fetch
            (3, 3, None, 45.0),
        ],
        RATES,
    )
    got = {r["month"]: r.asDict() for r in rate_feed_health(checked, rates).collect()}
    assert set(got) == {"2023-12", "2024-01", "2024-02"}
    assert (got["2024-01"]["covered_days"], got["2024-01"]["fetches"], got["2024-01"]["rejected_fetches"]) == (2, 3, 1)
    assert got["2024-01"]["coverage"] == 2 / 31
    assert (got["2024-02"]["covered_days"], got["2024-02"]["fetches"], got["2024-02"]["rejected_fetches"]) == (0, 2, 2)
    assert got["2024-02"]["days_in_month"] == 29 and got["2024-02"]["coverage"] == 0.0
    assert (got["2023-12"]["covered_days"], got["2023-12"]["fetches"]) == (1, 0)
