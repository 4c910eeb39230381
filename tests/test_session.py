"""Sizing of session settings."""

from kerbside.session import cluster_conf


def test_partitions_scale_with_input():
    small = cluster_conf(10 * 1024 ** 2, 8)
    big = cluster_conf(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 * 1024 // 128 + 1


def test_configure_sets_runtime_settings(spark):
    from kerbside.session import configure

    keys = cluster_conf(1, 1).keys()
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        configure(spark, 3 * 128 * 1024 ** 2, 1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
