"""Session helpers: size-checked broadcast and spreading small inputs."""

from ledgerlift.session import bounded_broadcast, new_work_dir, shared_dir, spread


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        lines = spark.range(5000).selectExpr("id % 1000 AS k")
        small_plan = _plan(lines.join(bounded_broadcast(big, limit_rows=5000), "k"))
        large_plan = _plan(lines.join(bounded_broadcast(big, limit_rows=10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small_plan
    assert "BroadcastHashJoin" not in large_plan


def test_spread_is_a_no_op_for_wide_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(100).repartition(cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores


def test_work_dirs_are_new_folders_under_the_shared_folder(spark):
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))
