from carelake.session import RECOMMENDED_CONF, new_work_dir, shared_dir


def test_shared_dir_reads_the_session_setting(spark):
    path = shared_dir(spark)
    assert path == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second and first.startswith(path + "/carelake/job-")


def test_recommended_settings_are_valid(spark):
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.streaming.stateStore"):
            continue
        old = spark.conf.get(key, None)
        spark.conf.set(key, value)
        assert spark.conf.get(key) == value
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
