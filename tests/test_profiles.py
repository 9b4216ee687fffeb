from clickwatch.plans import profiles as pr
from tests.compare import assert_same_rows, duck


def test_profiles_match_sql(spark, odd_dir):
    con = duck(odd_dir)
    assert_same_rows(pr.profile_detection_run(spark, odd_dir), con, pr.PROFILE_DETECTION_RUN_SQL)
    assert_same_rows(pr.profile_alert_counts(spark, odd_dir), con, pr.PROFILE_ALERT_COUNTS_SQL)
    valid = con.execute(f"SELECT count(*) FROM ({pr.VALID_PROFILE_SQL})").fetchall()[0][0]
    assert valid == 7


def test_failed_checks_are_named(spark, odd_dir):
    from clickwatch.sources.tables import read_table

    checked = pr.checked_profiles(read_table(spark, odd_dir, "detector_profiles"))
    reasons = {r.profile_name: r.failed_check for r in checked.collect()}
    assert reasons["standard"] is None
    assert reasons["slide_longer_than_window"] == "slide_longer_than_window"
    assert reasons["zero_slide"] == "slide_not_positive"
    assert reasons["empty_label"] == "empty_label"
    assert reasons["missing_ratio"] == "null_field"
