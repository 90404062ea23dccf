"""Physical-plan properties the jobs rely on for scale."""

from pulseframe.plans import messages
from pulseframe.plans import recordings as R
from pulseframe.plans.message_results import analysed_ecg, nearest_bp


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_frames_take_one_exchange_and_pruned_scan(spark, sf001):
    plan = plan_text(R.ecg_frames(R.ecg_lines(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "GreaterThan(line_no,2)" in plan


def test_filter_udf_runs_once_per_frame(spark, sf001):
    analysed = R.frame_analysis(R.ecg_lines(spark, sf001)).where("status = 'ok'")
    plan = plan_text(analysed)
    assert plan.count("ArrowEvalPython") == 1


def test_pressure_scan_reads_only_line_two(spark, sf001):
    from pulseframe.sources.abp_csv import pressure_frames

    plan = plan_text(pressure_frames(R.abp_lines(spark, sf001)))
    assert "EqualTo(line_no,2)" in plan


def test_beat_steps_skip_the_median_sort(spark, sf001):
    for step in (R.r_peaks, R.heart_rate, R.rr_intervals, R.q_point):
        assert "baseline" not in plan_text(step(spark, sf001))
    assert "baseline" in plan_text(R.pqrst_points(spark, sf001))


def test_pairing_reads_no_ecg_text(spark, sf001):
    assert plan_text(R.align_ecg_abp(spark, sf001)).count("line:string") == 1  # the pressure lines


def test_copies_are_removed_without_shuffling_message_texts(spark, sf001):
    msgs = messages.messages(spark, sf001)
    for job in (analysed_ecg(msgs), nearest_bp(msgs), messages.bp_daily_summary(spark, sf001),
                messages.message_quality_report(spark, sf001)):
        assert "first(value" not in plan_text(job)
    assert "first(value" in plan_text(messages.dedupe_messages(spark, sf001))
