"""Segment reports against plain loops over small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cohortlens.plans import segment_queries as sq
from cohortlens.plans.stages import BuyerStages


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, [r.asDict() for r in BuyerStages(spark, folder).standin_labeled.collect()]


def percent(rows, column, value):
    return 100 * sum(r[column] == value for r in rows) / len(rows)


def mean(rows, column):
    return sum(r[column] for r in rows) / len(rows)


def most_common(rows, column):
    return sorted(Counter(r[column] for r in rows if r[column] is not None).items(), key=lambda x: (-x[1], x[0].encode()))


def test_counts_by_segment(spark, tables):
    folder, buyers = tables
    labels = {b["cluster_label"] for b in buyers}
    for query, column in ((sq.country_segment_counts, "country"), (sq.segment_loan_mix, "loan_applied"), (sq.segment_purpose_mix, "acquisition_purpose")):
        counts = Counter((b[column], b["cluster_label"]) for b in buyers)
        found = {(r[column], r["label"]): r["clients"] for r in query(spark, folder).collect()}
        assert found == {(v, label): counts[v, label] for v in {b[column] for b in buyers} - {None} for label in labels}
    counts = Counter((b["country"], b["cluster_label"]) for b in buyers)
    top = [(i + 1, c, n, counts[c, "First-Time Buyers"]) for i, (c, n) in enumerate(most_common(buyers, "country")[:10])]
    found = sq.top_country_segments(spark, folder).orderBy("rank").collect()
    assert [(r["rank"], r["country"], r["total"], r["first_time_buyers"]) for r in found] == top
    options = defaultdict(list)
    for r in sq.filter_options(spark, folder).orderBy("filter_column", "position").collect():
        options[r["filter_column"]].append(r["value"])
    columns = {"segment": "cluster_label"} | {c: c for c in ("country", "region", "acquisition_purpose", "client_type")}
    assert options == {n: sorted({b[c] for b in buyers} - {None}, key=str.encode) for n, c in columns.items()}
