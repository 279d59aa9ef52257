from feedwharf import session
from feedwharf.operators import fan_out


def test_targets_share_cores_and_receive_all_their_rows(spark, monkeypatch):
    monkeypatch.setattr(fan_out, "LEAST_TASK_BYTES", 1)
    monkeypatch.setattr(session, "core_count", lambda spark: 1)
    targets = [str(i) for i in range(10)]
    df = spark.range(8000, numPartitions=8).selectExpr(
        "id", "CAST(id % 10 AS string) AS target"
    )

    def summarize_target(target, target_df):
        return target_df.rdd.getNumPartitions(), sorted(
            target_df.toArrow()["id"].to_pylist()
        )

    with session.session_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        partition_counts, ids = zip(
            *fan_out.fan_out(df, "target", targets, summarize_target).values()
        )
    assert list(ids) == [list(range(i, 8000, 10)) for i in range(10)]
    assert sum(partition_counts) <= 2 * len(targets)
