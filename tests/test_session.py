"""Session defaults and the shared work folder."""

from shelfspark.session import build_session, checkpoint_root, work_dir


def test_explicit_settings_win_over_defaults(spark):
    key = "spark.sql.session.timeZone"
    try:
        same = build_session("shelfspark-tests", conf={key: "Asia/Tokyo"})
        assert same is spark
        assert spark.conf.get(key) == "Asia/Tokyo"
        build_session("shelfspark-tests")
        assert spark.conf.get(key) == "UTC"
    finally:
        spark.conf.set(key, "UTC")


def test_work_folders_are_fresh_and_shared(spark):
    root = checkpoint_root(spark)
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/shelfspark/job/")
    assert work_dir(spark, "job", "run-1").endswith("/shelfspark/job/run-1")
