"""Session settings: cluster sizing follows the core count and keeps the recommended settings."""

from __future__ import annotations

from coursepulse.session import RECOMMENDED_CONF, cluster_settings


def test_cluster_settings_scale_with_cores():
    small, large = cluster_settings(16), cluster_settings(8000)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "24000"
    for key, value in RECOMMENDED_CONF.items():
        assert large[key] == value
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
