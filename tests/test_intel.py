"""Large indicator lists are joined instead of inlined and produce the same results."""

from functools import partial

import pytest

from tests.support import (
    START,
    assert_results_equal,
    make_df,
    request,
    collect_sorted_rows,
)
from tripline import intel, schemas
from tripline.operators import chains, detections, hits
from tripline.operators.near_misses import near_misses
from tripline.sources.archive import Archive


def indicators(spark, kind, count):
    return spark.range(count).selectExpr(
        "concat('value', id) AS indicator", f"'{kind}' AS kind", "'label' AS label"
    )


def test_only_lists_within_size_limits_are_inlined(spark):
    assert isinstance(
        intel.load_intel(indicators(spark, "ip", intel.MAX_INLINE_INDICATORS)),
        intel.InlineIntel,
    )
    assert isinstance(
        intel.load_intel(indicators(spark, "ip", intel.MAX_INLINE_INDICATORS + 1)),
        intel.JoinedIntel,
    )
    assert isinstance(
        intel.load_intel(indicators(spark, "domain", intel.MAX_INLINE_DOMAINS + 1)),
        intel.JoinedIntel,
    )


@pytest.mark.parametrize(
    "operator",
    [
        hits.signal_hits,
        near_misses,
        detections.ioc_summaries,
        partial(chains.correlated_chains, now=START),
    ],
    ids=["hits", "near misses", "indicator summaries", "chains"],
)
def test_joined_intel_matches_inline_intel(spark, odd, operator):
    archive = Archive(spark, odd)
    overlapping_domains = [
        {"indicator": name, "kind": "domain", "label": "x"}
        for name in ("test", "tunnel.test.example")
    ]
    indicators_df = archive.table("threat_intel").union(
        make_df(spark, schemas.INDICATOR, overlapping_domains)
    )
    indicators_df = indicators_df.union(
        indicators(spark, "domain", intel.MAX_INLINE_DOMAINS - 3)
    )
    inline_intel = intel.load_intel(indicators_df)
    assert isinstance(inline_intel, intel.InlineIntel)
    assert_results_equal(
        operator(archive.logs(), intel.JoinedIntel(indicators_df)),
        operator(archive.logs(), inline_intel),
    )


@pytest.mark.parametrize("load", [intel.load_intel, intel.JoinedIntel])
def test_duplicate_ip_indicators_do_not_duplicate_requests(spark, load):
    indicators_df = make_df(
        spark,
        schemas.INDICATOR,
        [{"indicator": "192.0.2.1", "kind": "ip", "label": label} for label in "BA"],
    )
    requests = make_df(spark, "web_logs", [request(), request(source_ip=None)])
    assert collect_sorted_rows(
        load(indicators_df).attribute(requests), "threat_actor"
    ) == [("A",), ("Unknown",)]
