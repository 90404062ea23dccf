"""Raw uploads and exports survive a round trip through files."""

import os
import tempfile

from pyspark.sql import functions as F

from pulseframe.plans.reports import save_traces, trace_lines
from pulseframe.sources.ecg_csv import lines_from_text_files, read_ecg_csv
from pulseframe.sources.messages import decode_samples, malformed_reason


def test_text_files_load_as_numbered_lines(spark):
    root = tempfile.mkdtemp(prefix="uploads-")
    folder = os.path.join(root, "ecg", "42")
    os.makedirs(folder)
    # Made-up readings, including Windows line ends and unreadable values.
    files = {
        "20260302_0000001.csv": "time,ecg\ns,mV\n0.000,-0.045\n0.002,-0.040\n0.004,nan\n",
        "20260302_0000002.csv": "time,ecg\r\ns,mV\r\n0.000,1\r\n0.002, 2.5 \r\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    lines = lines_from_text_files(spark, root)
    got = sorted((r.subject_id, r.file_name, r.line_no, r.line) for r in lines.collect())
    want = []
    for name, text in files.items():
        for i, line in enumerate(text[:-1].split("\n")):
            want.append((42, f"ecg/42/{name}", i + 1, line))
    assert got == sorted(want)
    samples = {(r.file_name, r.sample_no): r.value for r in read_ecg_csv(lines).collect()}
    assert samples == {
        ("ecg/42/20260302_0000001.csv", 0): -0.045,
        ("ecg/42/20260302_0000001.csv", 1): -0.040,
        ("ecg/42/20260302_0000001.csv", 2): None,
        ("ecg/42/20260302_0000002.csv", 0): 1.0,
        ("ecg/42/20260302_0000002.csv", 1): 2.5,
    }


def test_trace_lines_read_back_exactly(spark):
    z = [0.1, 1 / 3, 2e-7, 0.0, 1.0, 0.30000000000000004]
    frames = spark.createDataFrame(
        [("r/1.csv", 0, z, [1, 4], 1, 2, 3, 4, None)],
        "recording string, frame_no long, z array<double>, extrema array<int>,"
        " p_x int, q_x int, r_x int, s_x int, t_x int",
    )
    traces = {r.kind: r.line for r in trace_lines(frames).collect()}
    assert [float(v) for v in traces["signal"].split(", ")] == z
    assert traces["extrema"] == "1, 4"
    assert traces["landmarks"] == "1, 2, 3, 4, "
    out = os.path.join(tempfile.mkdtemp(prefix="traces-"), "out")
    save_traces(trace_lines(frames), out)
    kinds = sorted(d for d in os.listdir(out) if d.startswith("kind="))
    assert kinds == ["kind=extrema", "kind=landmarks", "kind=signal"]
    back = spark.read.text(os.path.join(out, "kind=signal")).first().value
    assert [float(v) for v in back.split(" ", 2)[2].split(", ")] == z


def test_only_valid_json_arrays_of_numbers_decode(spark):
    # Made-up message texts: the decoded samples and why the message is unusable.
    cases = {
        '[{"DataValueDouble": 1.5}, {"DataValueDouble": 2}]': ([1.5, 2.0], None),
        ' [ {"DataValueDouble": 1, "x": [1]} ] ': ([1.0], None),
        "[]": ([], "empty"),
        '[{"DataValueDouble": 1.5}, {"DataVal': (None, "unparsable"),
        '[{"DataValueDouble": 1.5}] tail': (None, "unparsable"),
        '[{"DataValueDouble": 1.5}]} tail': (None, "unparsable"),
        '[{"DataValueDouble": 1.5}]} ]': (None, "unparsable"),
        '[{"DataValueDouble": 1.5}], "b": 2': (None, "unparsable"),
        '[{"DataValueDouble": 1.5}], [{"DataValueDouble": 2}]': (None, "unparsable"),
        '[{"x": [1], "DataValueDouble": 1.5, "y": [[2]]}]': ([1.5], None),
        "[{'DataValueDouble': 1.5}]": (None, "unparsable"),
        '[{"DataValueDouble": NaN}]': (None, "unparsable"),
        '{"DataValueDouble": 1.5}': (None, "unparsable"),
        '[{"DataValueDouble": "NaN"}]': ([None], "bad_element"),
        '[{"DataValueDouble": "3"}]': ([None], "bad_element"),
        '[{"Datavalue": 3}]': ([None], "bad_element"),
    }
    texts = spark.createDataFrame([(t,) for t in cases], "value string").withColumn("s", decode_samples(F.col("value")))
    rows = texts.withColumn("why", malformed_reason(F.col("value"), F.col("s"))).collect()
    assert {r.value: (r.s, r.why) for r in rows} == cases
