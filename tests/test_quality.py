import datetime as dt

from fluwatch.operators import quality, snapshot_compare
from fluwatch.operators.curate import curate_flu, curate_hospital

from feeds import flu, hospital


def findings(df):
    return {(r.dataset, r.check): r.n_failed for r in df.collect()}


def test_header_only_snapshot(spark):
    empty = hospital(spark, [])
    assert findings(quality.check_non_empty(spark, empty, "hospital_feed")) == {
        ("hospital_feed", "missing"): 0, ("hospital_feed", "empty"): 1}
    assert findings(quality.check_dates(empty, "hospital_feed", "date")) == {
        ("hospital_feed", "invalid_dates"): 0, ("hospital_feed", "all_dates_invalid"): 1}


def test_missing_snapshot(spark):
    assert findings(quality.check_non_empty(spark, None, "flu_feed")) == {
        ("flu_feed", "missing"): 1, ("flu_feed", "empty"): 0}


def test_key_three_times_counts_three(spark):
    lines = hospital(spark, [
        {"seq": 1, "state": "KX", "date": "2024-01-01"},
        {"seq": 2, "state": "KX", "date": "2024-01-01"},
        {"seq": 2, "state": "KX", "date": "2024-01-01"},
        {"seq": 3, "state": "kx", "date": "2024-01-01"},
        {"seq": 4, "state": None, "date": None},
        {"seq": 5, "state": None, "date": None},
    ])
    got = findings(quality.check_duplicate_keys(lines, "hospital_feed", ["date", "state"]))
    assert got == {("hospital_feed", "duplicate_keys"): 5}


def test_dates_and_null_state(spark):
    lines = hospital(spark, [
        {"seq": 1, "state": " ", "date": "2024-02-30"},
        {"seq": 2, "state": None, "date": "2024-01-01"},
        {"seq": 3, "state": "ca", "date": None},
    ])
    assert findings(quality.check_dates(lines, "h", "date")) == {("h", "invalid_dates"): 2, ("h", "all_dates_invalid"): 0}
    assert findings(quality.check_null_state(lines, "h", "state")) == {("h", "null_state"): 1}


def test_required_columns(spark):
    lines = hospital(spark, [{"seq": 1}]).drop("inpatient_beds", "state")
    row = quality.check_required_columns(spark, lines, "hospital_feed", ["date", "state", "inpatient_beds"]).first()
    assert (row.n_failed, row.missing) == (2, "state,inpatient_beds")


def test_profile_and_coverage(spark):
    df = spark.createDataFrame(
        [("CA", dt.date(2024, 1, 6)), ("CA", dt.date(2024, 1, 27)), ("NY", dt.date(2024, 1, 13))],
        "state string, week_ending date",
    )
    p = quality.profile(df, "flu_weekly", "week_ending").first()
    assert (p.n_rows, p.n_states, p.first_date, p.last_date) == (3, 2, dt.date(2024, 1, 6), dt.date(2024, 1, 27))
    cov = {r.state: (r.n_rows, r.n_missing) for r in quality.coverage(df, "flu_weekly", "week_ending", 7).collect()}
    assert cov == {"CA": (2, 2), "NY": (1, 0)}
    empty = quality.profile(df.limit(0), "flu_weekly", "week_ending").first()
    assert (empty.n_rows, empty.n_states, empty.first_date) == (0, 0, None)


def test_rejected_lines_account_for_every_line(spark):
    lines = hospital(spark, [
        {"seq": 1, "state": "ca", "date": "2024-01-01"},
        {"seq": 2, "state": "CA", "date": "2024-01-01"},
        {"seq": 2, "state": "CA", "date": "2024-01-01"},
        {"seq": 3, "state": None, "date": "2024-01-01"},
        {"seq": 4, "state": "ny", "date": "2024-02-30"},
        {"seq": 5, "state": "ny", "date": "2024-01-02"},
    ])
    reasons = snapshot_compare.hospital_line_reasons(lines)
    rejected = {r.seq: r.reason for r in snapshot_compare.rejected(reasons, "hospital_daily").collect()}
    assert rejected == {1: "superseded", 3: "null_state", 4: "invalid_date"}
    distinct = lines.dropDuplicates(["file_id", "seq"]).count()
    assert curate_hospital(lines).count() + len(rejected) == distinct


def test_revisions(spark):
    old = flu(spark, [
        {"seq": 1, "region": "ca", "epiweek": "202401", "wili": "1.0"},
        {"seq": 2, "region": "ca", "epiweek": "202402", "wili": "2.0"},
        {"seq": 3, "region": "ca", "epiweek": "202403", "wili": None},
        {"seq": 4, "region": "ca", "epiweek": "202404", "wili": "4.0"},
    ])
    new = flu(spark, [
        {"seq": 1, "region": "ca", "epiweek": "202401", "wili": "1.0"},
        {"seq": 2, "region": "ca", "epiweek": "202402", "wili": "2.5"},
        {"seq": 3, "region": "ca", "epiweek": "202403", "wili": None},
        {"seq": 5, "region": "ca", "epiweek": "202405", "wili": "5.0"},
    ])
    got = {r.epiweek: (r.old_wili_pct, r.new_wili_pct, r.change)
           for r in snapshot_compare.revisions(curate_flu(old), curate_flu(new)).collect()}
    assert got == {202402: (2.0, 2.5, "revised"), 202404: (4.0, None, "removed"), 202405: (None, 5.0, "added")}


def test_missing_states_and_duplicate_report(spark):
    prev = curate_hospital(hospital(spark, [
        {"seq": 1, "state": "ca", "date": "2024-01-01"}, {"seq": 2, "state": "zz", "date": "2024-01-05"}]))
    now = curate_hospital(hospital(spark, [{"seq": 1, "state": "ca", "date": "2024-01-02"}]))
    got = [tuple(r) for r in snapshot_compare.missing_states(prev, now, "hhs", "report_date").collect()]
    assert got == [("hhs", "ZZ", dt.date(2024, 1, 5))]
    lines = hospital(spark, [
        {"seq": 1, "state": "KX", "date": "2024-01-01"}, {"seq": 7, "state": "kx ", "date": "2024-01-01T00:00:00"},
        {"seq": 7, "state": "kx ", "date": "2024-01-01T00:00:00"}, {"seq": 3, "state": "ca", "date": "2024-01-01"}])
    rep = [tuple(r) for r in snapshot_compare.duplicate_key_report(lines).collect()]
    assert rep == [("KX", dt.date(2024, 1, 1), 2, 7)]


def test_missing_states_without_full_curation(spark):
    prev_lines = hospital(spark, [
        {"seq": 1, "state": "ca", "date": "2024-01-01"}, {"seq": 2, "state": "zz", "date": "2024-01-05"},
        {"seq": 3, "state": "zz", "date": "bad"}, {"seq": 4, "state": "yy", "date": "2024-02-30"},
        {"seq": 5, "state": None, "date": "2024-01-01"}])
    new_lines = hospital(spark, [{"seq": 1, "state": "ca", "date": "2024-01-02"}, {"seq": 2, "state": "yy", "date": "x"}])
    fast = sorted(tuple(r) for r in snapshot_compare.states_missing_from_newest(prev_lines, new_lines, "hhs").collect())
    full = sorted(tuple(r) for r in snapshot_compare.missing_states(
        curate_hospital(prev_lines), curate_hospital(new_lines), "hhs", "report_date").collect())
    assert fast == full == [("hhs", "ZZ", dt.date(2024, 1, 5))]
    flu_prev = flu(spark, [{"seq": 1, "region": "ca", "epiweek": "202401"}, {"seq": 2, "region": "fl", "epiweek": "202553"}])
    flu_new = flu(spark, [{"seq": 1, "region": "ca", "epiweek": "202402"}])
    assert snapshot_compare.states_missing_from_newest(flu_prev, flu_new, "cdc").count() == 0


def test_superseded_lines_of_a_hot_key(spark):
    # Made-up feed lines: one state and day is sent 50 times.
    sent = [{"seq": i, "state": "kx ", "date": "2024-01-01"} for i in range(50)]
    lines = hospital(spark, [*sent, {"seq": 50, "state": "QV", "date": "2024-01-01"}])
    reasons = {r.seq: r.reason for r in snapshot_compare.hospital_line_reasons(lines).collect()}
    assert reasons == {**{i: "superseded" for i in range(49)}, 49: None, 50: None}
