"""Session helpers: work folder resolution and settings sized to the input."""

from supplyspark.session import WORK_DIR_CONF, scale_conf, source_tag, work_root


def test_work_root_follows_the_session_setting(spark):
    assert work_root(spark) == spark.conf.get(WORK_DIR_CONF).rstrip("/")


def test_source_tag_is_stable_and_distinct():
    assert source_tag("/data/sf1") == source_tag("/data/sf1/")
    assert source_tag("/data/sf1") != source_tag("/other/sf1")
    assert source_tag("/data/sf1").startswith("sf1-")


def test_scale_conf_sizes_shuffles_to_the_input():
    small = scale_conf(1 << 30, executor_cores=8)
    large = scale_conf(100 << 40, executor_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(large["spark.sql.autoBroadcastJoinThreshold"]) == 64 << 20
