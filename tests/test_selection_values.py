"""Dashboard selections and segment reports against plain loops over small tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from cohortlens.plans import segment_queries
from cohortlens.plans.stages import BuyerStages


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    """A folder with its buyers in segments, transactions and selections as plain rows."""
    folder = f"{data_root}/{request.param}"
    st = BuyerStages(spark, folder)
    buyers = [r.asDict() for r in st.standin_labeled.collect()]
    return folder, buyers, [r.asDict() for r in st.listings.drop("listing_note").collect()], [r.asDict() for r in st.selections.collect()]


def test_sales_per_segment(spark, tables):
    folder, buyers, listings, _ = tables
    segments = defaultdict(set)
    for b in buyers:
        segments[b["client_id"]].add(b["cluster_label"])
    sums = defaultdict(lambda: [0, 0.0, 0])
    for x in listings:
        for label in segments.get(x["client_ref"], ()) if x["client_ref"] is not None else ():
            own = sums[label, x["sale_date"].year, x["property_type"]]
            own[0] += 1
            own[1] += x["sale_price"] or 0.0
            own[2] += x["sale_price"] is not None
    out = {tuple(r)[:3]: tuple(r)[3:] for r in segment_queries.segment_sales(spark, folder).collect()}
    assert out.keys() == sums.keys()
    for key, (n, total, priced) in sums.items():
        assert out[key] == (n, pytest.approx(total), pytest.approx(total / priced) if priced else None)
