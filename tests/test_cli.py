"""The command-line jobs: sorted text output, quarantine, strict mode, exit codes."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from linetally import cli

from conftest import sf_dir

# A made-up AES key for the tests; it protects nothing.
KEY = b"0123456789abcdef"


def read_lines(folder: str) -> list[str]:
    out = []
    for name in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(name, encoding="utf-8") as handle:
            out.extend(line.rstrip("\n") for line in handle)
    return out


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="linetally-cli-")


def table(name: str) -> str:
    return os.path.join(sf_dir("sf0.001"), f"{name}.parquet")


def test_word_count_writes_sorted_lines_and_refuses_existing_output(spark, work):
    out = os.path.join(work, "out")
    assert cli.main(["word_count", "--input", table("text_lines"), "--output", out]) == 0
    lines = read_lines(out)
    keys = [line.split("\t")[0].encode("utf-8") for line in lines]
    assert keys == sorted(keys) and len(keys) == len(set(keys))
    assert all(line.split("\t")[1].isdigit() for line in lines)
    assert cli.main(["word_count", "--input", table("text_lines"), "--output", out]) == 1


def test_numeric_keys_sort_by_value(spark, work):
    out = os.path.join(work, "out")
    assert cli.main(["word_length_histogram", "--input", table("text_lines"), "--output", out]) == 0
    keys = [int(line.split("\t")[0]) for line in read_lines(out)]
    assert keys == sorted(keys)


def test_strict_mode_fails_before_writing(spark, work):
    out = os.path.join(work, "out")
    code = cli.main(["hot_cold_days", "--input", table("station_lines"), "--output", out,
                     "--strict"])
    assert code == 1 and not os.path.exists(out)


def test_quarantine_and_values_joined_by_spaces(spark, work):
    out, bad = os.path.join(work, "out"), os.path.join(work, "bad")
    assert cli.main(["listener_activity", "--input", table("listen_lines"), "--output", out,
                     "--quarantine", bad]) == 0
    first = read_lines(out)[0]
    user, values = first.split("\t")
    assert user == str(int(user)) and len(values.split(" ")) == 4
    assert spark.read.parquet(bad).count() > 0


def test_average_salary_prints_32_bit_floats(spark, work):
    out = os.path.join(work, "out")
    assert cli.main(["average_salary", "--input", table("salary_lines"), "--output", out]) == 0
    values = [line.split("\t")[1] for line in read_lines(out)]
    assert all("." in v or "E" in v for v in values)


def test_deidentify_keeps_key_out_of_output(spark, work):
    key_file = os.path.join(work, "key")
    with open(key_file, "wb") as handle:
        handle.write(KEY)
    out, bad = os.path.join(work, "out"), os.path.join(work, "bad")
    assert cli.main(["deidentify_patients", "--input", table("patient_lines"), "--output", out,
                     "--quarantine", bad, "--key-file", key_file]) == 0
    text = "\n".join(read_lines(out))
    assert KEY.decode() not in text and KEY.hex() not in text
    assert all(len(line.split(",")) == 9 for line in read_lines(out))
    assert spark.read.parquet(bad).where("line is not null").count() == 0
    assert cli.main(["deidentify_patients", "--input", table("patient_lines"),
                     "--output", os.path.join(work, "other")]) == 1


def test_plain_text_input(spark, work):
    src = os.path.join(work, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as handle:
        handle.write("b a\r\na\n\nc")
    out = os.path.join(work, "out")
    assert cli.main(["word_count", "--text", "--input", src, "--output", out]) == 0
    assert read_lines(out) == ["a\t2", "b\t1", "c\t1"]


def test_any_analysis_runs_from_the_catalogue(spark, work):
    out = os.path.join(work, "out")
    code = cli.main(["table", "top_std_callers", "--tables", sf_dir("sf0.001"), "--output", out])
    assert code == 0
    table = spark.read.parquet(out)
    assert table.columns == ["rank", "caller", "minutes", "calls"] and table.count() == 10
    assert cli.main(["table", "top_std_callers", "--tables", sf_dir("sf0.001"),
                     "--output", out]) == 1


def test_patent_families_set_malformed_lines_aside(spark, work):
    tables, out = os.path.join(work, "families"), os.path.join(work, "family-sizes")
    # Made-up lines; the second has a dangling token.
    spark.createDataFrame([(1, "a b b c"), (2, "a d e")], "line_id long, line string").write.parquet(
        os.path.join(tables, "patent_family_lines.parquet"))
    command = ["table", "patent_family_sizes", "--tables", tables, "--output"]
    assert cli.main([*command, out]) == 0
    assert {(r["patent"], r["family_size"]) for r in spark.read.parquet(out).collect()} == {("a", 2), ("b", 1)}
    bad = spark.read.parquet(f"{out}-malformed").collect()
    assert [(r["line_id"], r["line"]) for r in bad] == [(2, "a d e")] and bad[0]["reason"]
    assert cli.main([*command, f"{out}-2", "--quarantine", f"{out}-malformed"]) == 1


def test_stream_command_processes_landed_files_once(spark, work):
    import shutil

    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    shutil.copy(table("call_lines"), os.path.join(landing, "part-0.parquet"))
    out = os.path.join(work, "stream")
    assert cli.main(["stream", "heavy_callers", "--landing", landing, "--out", out, "--once"]) == 0
    from linetally.plans import calls
    from linetally.streaming import jobs

    got = sorted(tuple(r) for r in jobs.read_heavy_callers(spark, jobs.StreamPaths(out)).collect())
    want = sorted(tuple(r) for r in calls.run_heavy_callers(spark, sf_dir("sf0.001")).collect())
    assert got == want
    assert cli.main(["stream", "deidentify_patients", "--landing", landing, "--out",
                     os.path.join(work, "other"), "--once"]) == 1


def test_merge_command_runs_incrementally(spark, work):
    from linetally.plans import calls
    from linetally.streaming.incremental import current_table

    landing = table("call_lines")
    folder = os.path.join(work, "minutes")
    assert cli.main(["merge", "--input", landing, "--table", folder,
                     "--cutoff", "2026-03-15 00:00:00"]) == 0
    assert cli.main(["merge", "--input", landing, "--table", folder]) == 0
    got = sorted(tuple(r) for r in current_table(spark, folder).collect())
    want = sorted(tuple(r) for r in calls.run_std_minutes_per_caller(spark, sf_dir("sf0.001"))
                  .collect())
    assert got == want


def test_shifted_layout_command_writes_every_line(spark, work):
    key_file = os.path.join(work, "key")
    with open(key_file, "wb") as handle:
        handle.write(KEY)
    out = os.path.join(work, "out")
    assert cli.main(["deidentify_patients_reference_layout", "--input", table("patient_lines"),
                     "--output", out, "--key-file", key_file]) == 0
    written = read_lines(out)
    assert len(written) == spark.read.parquet(table("patient_lines")).count()
    assert KEY.decode() not in "\n".join(written)


def test_patent_keys_sort_as_text_and_odd_lines_are_quarantined(spark, work):
    out, bad = os.path.join(work, "out"), os.path.join(work, "bad")
    assert cli.main(["sub_patent_count", "--input", table("patent_lines"), "--output", out,
                     "--quarantine", bad]) == 0
    keys = [line.split("\t")[0] for line in read_lines(out)]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    reasons = {r["reason"] for r in spark.read.parquet(bad).collect()}
    assert reasons <= {"odd number of tokens"} and reasons


def test_malformed_lines_go_beside_the_output_by_default(spark, work):
    source, out = os.path.join(work, "years.txt"), os.path.join(work, "beside")
    with open(source, "w") as handle:
        handle.write("1950 12\n1950 3O\n")
    command = ["yearly_max_temperature", "--text", "--input", source, "--output"]
    assert cli.main([*command, out]) == 0
    assert spark.read.parquet(f"{out}-malformed").count() == 1
    # A folder that is already there stops the run before it writes anything.
    other = os.path.join(work, "other")
    assert cli.main([*command, other, "--quarantine", f"{out}-malformed"]) == 1
    assert not os.path.exists(other)


def test_deidentified_table_needs_a_key(spark, work):
    out = os.path.join(work, "no-key")
    assert cli.main(["table", "deidentify_patients", "--tables", sf_dir("sf0.001"),
                     "--output", out]) == 1
    assert not os.path.exists(out)
