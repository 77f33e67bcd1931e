"""Approximate delay quantiles stay within the allowed rank error of the exact ones."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from monsoon.functions import labels as L
from monsoon.plans import layers
from monsoon.plans import queries as Q


def test_quantiles_within_rank_tolerance(spark, medium, odd):
    for d in (medium, odd):
        got = {(r.serviceType, r.risk_segment): r for r in Q.delay_quantiles_by_segment(spark, d).collect()}
        rows = (
            layers.features(spark, d)
            .filter(L.is_express())
            .select("serviceType", L.risk_segment().alias("risk_segment"), "delay_min")
            .collect()
        )
        groups = defaultdict(list)
        counts = defaultdict(int)
        for r in rows:
            counts[(r.serviceType, r.risk_segment)] += 1
            if r.delay_min is not None:
                groups[(r.serviceType, r.risk_segment)].append(r.delay_min)
        assert set(got) == set(counts)
        for key, row in got.items():
            assert row.orders == counts[key]
            values = sorted(groups[key])
            n = len(values)
            for q, value in ((0.5, row.p50_delay_min), (0.9, row.p90_delay_min), (0.99, row.p99_delay_min)):
                if n == 0:
                    assert value is None
                    continue
                exact_rank = max(1, math.ceil(q * n))
                slack = max(1, math.ceil(0.01 * n))
                lo, hi = values[max(0, exact_rank - 1 - slack)], values[min(n - 1, exact_rank - 1 + slack)]
                assert lo <= value <= hi and value in values
