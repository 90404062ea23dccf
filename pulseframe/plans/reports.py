"""Reports over the analysed recordings: summaries, episodes, rankings and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import FRAME_LEN, MS_PER_SAMPLE
from ..operators.episodes import label_runs
from ..sources.abp_csv import pressure_lines
from ..sources.ecg_csv import HEADER_LINES, LINE_COLUMNS
from ..functions.parsing import parse_decimal, recording_of, second_field
from ..operators.ordering import join_null_safe
from ..tables import cut_lineage, read_table, work_dir
from . import recordings as R
from .results_table import recording_day

def _is_ok():
    return F.col("status") == "ok"


def _ok_mean(col: str):
    return F.avg(F.when(_is_ok(), F.col(col)))


def recording_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: frames, usable frames, mean HR and risk, top stress, mean pressures."""
    res = R.recording_results(spark, data_dir)
    return res.groupBy("subject_id", "recording").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(_is_ok()).alias("ok_frames"),
        _ok_mean("hr").alias("mean_hr"),
        _ok_mean("risk").alias("mean_risk"),
        F.max(F.when(_is_ok(), F.col("stress"))).alias("max_stress"),
        F.avg("systolic").alias("mean_systolic"),
        F.avg("diastolic").alias("mean_diastolic"),
    )


def subject_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and recording day (from the file name): frames and HR, risk, stress over usable frames."""
    res = R.recording_results(spark, data_dir).withColumn(
        "day",
        F.to_date(F.regexp_extract(F.element_at(F.split("recording", "/"), -1), r"^([^_]*)_", 1),
                  "yyyyMMdd"),
    )
    return res.groupBy("subject_id", "day").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(_is_ok()).alias("ok_frames"),
        F.min(F.when(_is_ok(), F.col("hr"))).alias("min_hr"),
        F.max(F.when(_is_ok(), F.col("hr"))).alias("max_hr"),
        _ok_mean("hr").alias("mean_hr"),
        _ok_mean("risk").alias("mean_risk"),
        F.max(F.when(_is_ok(), F.col("stress"))).alias("max_stress"),
    )


def stress_episodes(spark: SparkSession, data_dir: str, level: float = 0.5) -> DataFrame:
    """Maximal runs of consecutive usable frames with stress at or above ``level``."""
    ok = R.recording_results(spark, data_dir).where(_is_ok()).select(
        "subject_id", "recording", "frame_no", "stress"
    )
    order = R.subject_order()
    runs = label_runs(ok, ["subject_id"], order, F.col("stress") >= level)
    eps = runs.groupBy("subject_id", "run_id").agg(
        F.min(F.struct("recording", "frame_no")).alias("first"),
        F.max(F.struct("recording", "frame_no")).alias("last"),
        F.count(F.lit(1)).alias("frames"),
        F.max("stress").alias("max_stress"),
    )
    w = Window.partitionBy("subject_id").orderBy("first")
    return eps.select(
        "subject_id",
        F.row_number().over(w).cast("int").alias("episode_no"),
        F.col("first.recording").alias("first_recording"),
        F.col("first.frame_no").alias("first_frame"),
        F.col("last.recording").alias("last_recording"),
        F.col("last.frame_no").alias("last_frame"),
        "frames",
        "max_stress",
    )


def top_risk_subjects(spark: SparkSession, data_dir: str, k: int = 10,
                      min_frames: int = 12) -> DataFrame:
    """The ``k`` subjects with the highest mean risk over at least ``min_frames`` usable frames.

    The ranking is a top-k (each task keeps its best k, then they merge), so
    no task sorts all subjects.
    """
    per = (
        R.recording_results(spark, data_dir).where(_is_ok())
        .groupBy("subject_id")
        .agg(F.avg("risk").alias("mean_risk"), F.count(F.lit(1)).alias("ok_frames"))
        .where(F.col("ok_frames") >= min_frames)
    )
    top = per.orderBy(F.col("mean_risk").desc(), F.col("subject_id").asc()).limit(k)
    w = Window.orderBy(F.col("mean_risk").desc(), F.col("subject_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "subject_id", "mean_risk", "ok_frames"
    )


def cohort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """HR, risk and pressure by sex and birth decade, with per-sex subtotals and a total.

    Usable frames are first reduced to one row of sums per subject, so the
    rollup works on subjects, not frames.
    """
    per_subject = (
        R.recording_results(spark, data_dir).where(_is_ok())
        .groupBy("subject_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("hr").alias("hr_sum"),
            F.sum("risk").alias("risk_sum"),
            F.sum("systolic").alias("sys_sum"),
            F.count("systolic").alias("sys_n"),
        )
    )
    subjects = read_table(spark, data_dir, "subjects", "subject_id", "sex", "birth_year").select(
        "subject_id", "sex", (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("decade")
    )
    joined = per_subject.join(subjects, "subject_id")
    rolled = joined.rollup("sex", "decade").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("subjects"),
        F.sum("n").alias("ok_frames"),
        (F.sum("hr_sum") / F.sum("n")).alias("mean_hr"),
        (F.sum("risk_sum") / F.sum("n")).alias("mean_risk"),
        (F.sum("sys_sum") / F.sum("sys_n")).alias("mean_systolic"),
    )
    level = F.when(F.col("_gid") == 0, "sex_decade").when(F.col("_gid") == 1, "sex").otherwise("all")
    return rolled.select(
        level.alias("level"), "sex", "decade", "subjects", F.col("ok_frames").cast("bigint"),
        "mean_hr", "mean_risk", "mean_systolic",
    )


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ECG upload: lines, copies, samples, unreadable values, whole frames, matching ABP.

    Lines are marked in bitmaps of 64 lines before the shuffle, so repeated rows
    count once and neither the text nor a row per line is moved or held.
    """
    lines = read_table(spark, data_dir, "ecg_lines", *LINE_COLUMNS)
    bit = F.expr("shiftleft(1L, cast(line_no % 64 as int))")
    is_sample = F.col("line_no") > HEADER_LINES
    is_bad = parse_decimal(second_field(F.col("line"))).isNull()
    marked = lines.groupBy("subject_id", "file_name", F.floor(F.col("line_no") / 64).alias("_word")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bit_or(bit).alias("lines"),
        F.bit_or(F.when(is_sample, bit).otherwise(0)).alias("samples"),
        F.bit_or(F.when(is_sample & is_bad, bit).otherwise(0)).alias("bad_values"),
        F.max(F.col("line").endswith("\r").cast("int")).alias("_crlf"),
    )
    per_file = marked.groupBy("subject_id", "file_name").agg(
        F.sum(F.bit_count("lines")).alias("lines"),
        (F.sum("rows") - F.sum(F.bit_count("lines"))).alias("repeated_rows"),
        F.sum(F.bit_count("samples")).alias("samples"),
        F.sum(F.bit_count("bad_values")).alias("bad_values"),
        F.max("_crlf").alias("_crlf"),
    )
    abp = pressure_lines(read_table(spark, data_dir, "abp_lines", *LINE_COLUMNS))
    abp_counts = abp.groupBy("recording").agg(F.max(F.size("values")).alias("abp_samples"))
    out = per_file.withColumn("recording", recording_of(F.col("file_name"))).join(
        abp_counts, "recording", "left"
    )
    return out.select(
        "subject_id", "file_name", "lines", F.col("repeated_rows").cast("bigint"), "samples",
        "bad_values",
        F.floor(F.col("samples") / F.lit(FRAME_LEN)).cast("bigint").alias("complete_frames"),
        F.col("abp_samples").isNotNull().alias("has_abp"),
        F.coalesce(F.col("abp_samples"), F.lit(0)).cast("bigint").alias("abp_samples"),
        (F.col("_crlf") == 1).alias("crlf"),
    )


def hr_anomalies(spark: SparkSession, data_dir: str, lookback: int = 60, min_ref: int = 20,
                 limit_sd: float = 3.0) -> DataFrame:
    """Usable frames whose HR departs by more than ``limit_sd`` SDs from the preceding ones."""
    ok = R.recording_results(spark, data_dir).where(_is_ok()).select(
        "subject_id", "recording", "frame_no", "hr"
    )
    return hr_departures(ok, lookback, min_ref, limit_sd)


def hr_departures(ok: DataFrame, lookback: int, min_ref: int, limit_sd: float) -> DataFrame:
    """Compare each frame's HR with the up to ``lookback`` frames before it in its subject.

    The reference frames can lie in earlier recordings.  Each recording
    contributes the tail of its HR values, a window over one row per
    recording carries the last ``lookback`` values into the next, and the
    per-frame comparison runs per recording, so a busy subject is split.
    """
    kc = ["subject_id", "recording"]
    rows = cut_lineage(ok.repartition(*kc))
    tails = rows.groupBy(*kc).agg(
        F.array_sort(F.collect_list(F.struct("frame_no", "hr"))).alias("_cells")
    ).withColumn("_all", F.transform("_cells", lambda c: c["hr"]))
    tails = tails.withColumn("_tail", _last_values("_all", lookback)).select(*kc, "_tail")
    wk = Window.partitionBy("subject_id").orderBy("recording")
    carry = tails.withColumn(
        "_carry_all", F.flatten(F.collect_list("_tail").over(wk.rowsBetween(-lookback, -1)))
    ).withColumn("_carry", _last_values("_carry_all", lookback)).select(*kc, "_carry")
    wc = Window.partitionBy(*kc).orderBy("frame_no").rowsBetween(-lookback, -1)
    framed = join_null_safe(rows, carry, kc).withColumn(
        "_ref_all", F.concat("_carry", F.collect_list("hr").over(wc))
    ).withColumn("_ref", _last_values("_ref_all", lookback))
    n = F.size("_ref")
    mean = F.try_divide(F.aggregate("_ref", F.lit(0.0), lambda a, v: a + v), n)
    framed = framed.withColumn("_n", n).withColumn("ref_mean", mean)
    var = F.try_divide(
        F.aggregate("_ref", F.lit(0.0),
                    lambda a, v: a + (v - F.col("ref_mean")) * (v - F.col("ref_mean"))),
        n - 1,
    )
    framed = framed.withColumn("ref_sd", F.sqrt(var))
    z = (F.col("hr") - F.col("ref_mean")) / F.col("ref_sd")
    return (
        framed.where(
            (F.col("_n") >= min_ref)
            & (F.col("ref_sd") > 0)
            & (F.abs(F.col("hr") - F.col("ref_mean")) > F.lit(limit_sd) * F.col("ref_sd"))
        )
        .select("subject_id", "recording", "frame_no", "hr", "ref_mean", "ref_sd", z.alias("z"))
    )


def _last_values(arr: str, n: int):
    return F.slice(arr, F.greatest(F.lit(1), F.size(arr) - (n - 1)), n)


def beat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per detected R peak with its recording position and gap to the previous beat.

    The gap across a frame boundary uses the previous frame's last beat when
    that frame is clean; the lookup is a window over one recording.
    """
    frames = R.frame_analysis(R.ecg_lines(spark, data_dir))
    per_frame = frames.select(
        "subject_id", "recording", "frame_no", "r_peaks",
        (F.col("status") != "malformed").alias("clean"),
    )
    w = Window.partitionBy("recording").orderBy("frame_no")
    prev = per_frame.withColumn("_prev_no", F.lag("frame_no").over(w)).withColumn(
        "_prev_last",
        F.when(F.lag("clean").over(w), F.get(F.lag("r_peaks").over(w),
                                             F.size(F.lag("r_peaks").over(w)) - 1)),
    ).where("clean")
    beats = prev.select(
        "subject_id", "recording", "frame_no", "_prev_no", "_prev_last",
        F.posexplode("r_peaks").alias("i", "pos"),
    )
    sample_no = F.col("frame_no") * FRAME_LEN + F.col("pos")
    beats = beats.withColumn("sample_no", sample_no)
    w2 = Window.partitionBy("recording", "frame_no").orderBy("i")
    prev_pos = F.lag("pos").over(w2)
    from_prev_frame = F.when(
        (F.col("_prev_no") == F.col("frame_no") - 1) & F.col("_prev_last").isNotNull(),
        F.col("sample_no") - ((F.col("frame_no") - 1) * FRAME_LEN + F.col("_prev_last")),
    )
    gap = F.when(F.col("i") > 0, F.col("pos") - prev_pos).otherwise(from_prev_frame)
    return beats.select(
        "subject_id", "recording", "frame_no", F.col("pos").cast("int"), "sample_no",
        (gap * F.lit(MS_PER_SAMPLE)).alias("rr_prev_ms"),
    )


def hr_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th HR percentile per subject over usable frames.

    ``percentile_approx`` keeps a mergeable quantile sketch per subject, so a
    subject with many frames is summarised map-side, not in one task.
    """
    ok = R.recording_results(spark, data_dir).where(_is_ok())
    per = ok.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hr", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return per.select(
        "subject_id", "n",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
    )


def frame_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled recording: labelled frames, disputed frames and labels of missing frames."""
    labels = read_table(spark, data_dir, "frame_labels").distinct().withColumn(
        "recording", recording_of(F.col("file_name"))
    )
    frames = R.frame_keys(R.ecg_lines(spark, data_dir)).select(
        "recording", "frame_no", F.lit(True).alias("_exists")
    )
    joined = labels.join(frames, ["recording", "frame_no"], "left")
    per_frame = joined.groupBy("recording", "frame_no").agg(
        F.max(F.col("_exists").isNotNull().cast("int")).alias("exists"),
        F.count(F.lit(1)).alias("n_labels"),
        F.count_if(F.col("high_risk")).alias("n_true"),
        F.count_if(~F.col("high_risk")).alias("n_false"),
    )
    return per_frame.groupBy("recording").agg(
        F.count_if(F.col("exists") == 1).alias("labelled_frames"),
        F.count_if((F.col("exists") == 1) & (F.col("n_true") > 0) & (F.col("n_false") > 0))
        .alias("disputed"),
        F.sum(F.when(F.col("exists") == 0, F.col("n_labels")).otherwise(0)).cast("bigint")
        .alias("orphan_labels"),
    )


def _fmt(col: str, digits: int):
    return F.format_string(f"%.{digits}f", F.round(F.col(col), digits))


def report_lines(res: DataFrame) -> DataFrame:
    """One readable line per analysed frame."""
    head = F.concat_ws(" ", F.col("subject_id").cast("string"), "recording",
                       F.col("frame_no").cast("string"))
    ok_text = F.concat(
        F.lit("stress="), _fmt("stress", 1), F.lit(" hr="), _fmt("hr", 1),
        F.lit(" hrv_ms="), _fmt("hrv_ms", 1), F.lit(" risk="), _fmt("risk", 3),
    )
    tail = F.when(_is_ok(), ok_text).otherwise(F.concat(F.lit("skipped: "), F.col("status")))
    return res.select("subject_id", "recording", "frame_no",
                      F.concat(head, F.lit(" "), tail).alias("line"))


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines of every analysed frame, also written as text files per day."""
    lines = cut_lineage(report_lines(R.recording_results(spark, data_dir)))
    save_report(lines, work_dir(spark, "report"))
    return lines


def save_report(report: DataFrame, path: str) -> None:
    """Write the report lines as text files, one folder per day of recording."""
    dated = report.select(recording_day(F.col("recording")).alias("day"), "line")
    dated.write.mode("overwrite").partitionBy("day").text(path)


def trace_lines(frames: DataFrame) -> DataFrame:
    """Three text lines per clean frame: conditioned signal, extrema and landmarks."""
    def joined(arr):
        return F.array_join(F.transform(arr, lambda v: F.coalesce(v.cast("string"), F.lit(""))),
                            ", ", "")
    landmarks = F.array("p_x", "q_x", "r_x", "s_x", "t_x")
    kinds = F.array(
        F.struct(F.lit("signal").alias("kind"), joined(F.col("z")).alias("line")),
        F.struct(F.lit("extrema").alias("kind"), joined(F.col("extrema")).alias("line")),
        F.struct(F.lit("landmarks").alias("kind"), joined(landmarks).alias("line")),
    )
    return frames.select("recording", "frame_no", F.inline(kinds))


def export_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = R.ecg_frames(R.ecg_lines(spark, data_dir)).where(F.col("n_null") == 0)
    from ..operators.features import analyze_frames

    traces = cut_lineage(trace_lines(analyze_frames(frames, malformed=F.lit(False))))
    save_traces(traces, work_dir(spark, "traces"))
    return traces


def save_traces(traces: DataFrame, path: str) -> None:
    """Write trace lines as text, one folder per kind."""
    traces.select("kind", F.concat_ws(" ", "recording", F.col("frame_no").cast("string"),
                                      "line").alias("value")).write.mode("overwrite") \
        .partitionBy("kind").text(path)
