"""Test line parsing, TSV I/O and cleaning. All input lines are synthetic; some are malformed."""

import sys

import pytest

import rulesift
from rulesift.functions.text import WHITESPACE
from rulesift.operators.lines import find_header
from rulesift.plans.cleaning import Layout, clean_file, profile_file
from rulesift.sources.tsv import read_written_lines
from tests.tables import make_line_table, has_same_rows, table, collect_sorted_tuples

RAW_LINES = [
    "trailer",
    "id\tstate \tcode\tlabel\tnote\tsize",
    "1\tZQ\t a\tApple \tx\t",
    "2\tZQ\ta\tApple\ty\t3",
    "id\t state\tcode\tlabel\tnote\tsize ",
    "3\tZQ\tb\tPear\tx\t3",
    "",
    "4\tZQ\tb\tPear\ty\t\ttoo many",
]
LAYOUT = Layout("id state code label note size".split(), deny=["note"])


def write_text(path, lines, ending="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def test_whitespace_matches_python_isspace():
    assert set(WHITESPACE) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }


def test_field_count_includes_trailing_empty_fields_and_ignores_quoting(spark):
    lines_df = make_line_table(spark, ["a\t\t", "", '"a\tb"\tc', "a\tb\tc\t"])
    assert has_same_rows(
        rulesift.wellformed_rows(lines_df, 3).select("line_id"), [(0,), (20,)]
    )
    assert collect_sorted_tuples(
        rulesift.malformed_rows(lines_df, 3), "line_id", "n_found"
    ) == [(10, 1), (30, 4)]


def test_row_counts_account_for_every_line(spark):
    lines_df = make_line_table(spark, RAW_LINES)
    assert collect_sorted_tuples(
        rulesift.row_counts(lines_df, find_header(lines_df, 6), 6)
    ) == [("a.tsv", 8, 3, 2, 3)]


def test_header_with_padded_first_field_is_treated_as_data(spark):
    lines_df = make_line_table(spark, ["a\tb", "a\t b", " a\tb", "a \tb"])
    assert rulesift.drop_header_rows(lines_df, "a\tb", padded=True).count() == 2
    assert rulesift.drop_header_rows(lines_df, "a\tb").count() == 3


def test_trim_fields_removes_only_leading_and_trailing_whitespace(spark):
    padded = f"{WHITESPACE}x \N{ZERO WIDTH SPACE}{WHITESPACE}"
    df = table(spark, "a b c", [(padded, padded, WHITESPACE)])
    assert collect_sorted_tuples(rulesift.trim_fields(df)) == [
        (padded.strip(), padded.strip(), "")
    ]
    assert collect_sorted_tuples(rulesift.trim_fields(df, skip_first=True)) == [
        (padded, padded.strip(), "")
    ]


def test_select_and_drop_columns(spark):
    df = table(spark, "a.b c d", [])
    assert rulesift.first_columns(df, 2).columns == ["a.b", "c"]
    assert rulesift.first_columns(df, 9).columns == df.columns
    assert rulesift.drop_columns(df, ["c"]).columns == ["a.b", "d"]
    with pytest.raises(ValueError, match="unknown columns"):
        rulesift.drop_columns(df, ["C"])


def test_directory_scan_uses_header_of_first_nonempty_file(spark, tmp_path):
    write_text(tmp_path / "in put" / "0.tsv", [])
    write_text(
        tmp_path / "in put" / "1 first.tsv", ["a\tb", "1\t", "short"], ending="\r\n"
    )
    write_text(tmp_path / "in put" / "2.tsv", ["a much longer line\t 2", "a\tb", "\t"])
    df = rulesift.scan_tsv(spark, str(tmp_path / "in put"))
    assert df.columns == ["a", "b"]
    assert has_same_rows(df, [("1", ""), ("a much longer line", " 2"), ("", "")])


def test_scan_reads_headerless_file_with_explicit_column_names(spark, tmp_path):
    path = write_text(tmp_path / "plain.tsv", ["1\t2", "3\t4"])
    assert collect_sorted_tuples(rulesift.scan_tsv(spark, path, ["a", "b"])) == [
        ("1", "2"),
        ("3", "4"),
    ]


def test_scan_rejects_duplicate_column_names(spark, tmp_path):
    with pytest.raises(ValueError, match="repeated"):
        rulesift.scan_tsv(spark, write_text(tmp_path / "twice.tsv", ["a\tb\ta"]))


def test_invalid_utf8_bytes_become_replacement_characters(spark, tmp_path):
    (tmp_path / "latin.tsv").write_bytes(b"a\ncaf\xe9\n")
    df = rulesift.scan_tsv(spark, str(tmp_path / "latin.tsv"))
    assert collect_sorted_tuples(df) == [("caf\N{REPLACEMENT CHARACTER}",)]


@pytest.mark.parametrize("single_file", [False, True])
def test_round_trip_preserves_special_characters(spark, tmp_path, single_file):
    rows = [
        ('"q"', " pad "),
        ("#hash", "back\\slash"),
        ("", ""),
        ("\0", "é;\N{LINE SEPARATOR}"),
    ]
    df = table(
        spark, "a b", [*rows, (None, "x"), ("tab\t", ""), ("", "\n"), ("\r", "")]
    )
    path = tmp_path / "out"
    rejects_path = str(tmp_path / "rejects")
    rulesift.write_tsv(df.repartition(3), str(path), single_file, rejects_path)

    assert has_same_rows(rulesift.scan_tsv(spark, str(path)), [*rows, ("", "x")])
    assert has_same_rows(
        spark.read.parquet(rejects_path), [("tab\t", ""), ("", "\n"), ("\r", "")]
    )
    contents = [
        part.read_bytes() for part in path.glob("part-*") if part.stat().st_size
    ]
    assert all(
        data.startswith(b"a\tb\n") and data.count(b"a\tb\n") == 1 for data in contents
    )
    assert (len(contents) == 1) == single_file


def test_write_fails_on_embedded_delimiter_without_rejects_path(spark, tmp_path):
    with pytest.raises(Exception, match="tab or a line break"):
        rulesift.write_tsv(table(spark, "a", [("x\ty",)]), str(tmp_path / "out"))


@pytest.mark.parametrize("header", [["a\tb"], ["a", "b"]])
def test_write_rejects_invalid_header(spark, tmp_path, header):
    with pytest.raises(ValueError, match="header"):
        rulesift.write_tsv(table(spark, "a", []), str(tmp_path / "out"), header=header)


def test_round_trip_preserves_header_of_empty_table(spark, tmp_path):
    rulesift.write_tsv(table(spark, "a b", []), str(tmp_path / "out"))
    df = rulesift.scan_tsv(spark, str(tmp_path / "out"))
    assert (df.columns, df.count()) == (["a", "b"], 0)


def test_read_written_lines_preserves_rows_equal_to_header(spark, tmp_path):
    df = table(spark, "a b", [("a", "b"), ("a", "b"), ("1", "2")]).repartition(2)
    rulesift.write_tsv(df, str(tmp_path / "out"))
    lines_df = read_written_lines(spark, str(tmp_path / "out"), df.columns)
    assert has_same_rows(lines_df, [("a\tb",), ("a\tb",), ("1\t2",)])


def test_existing_output_is_not_overwritten(spark, tmp_path):
    existing_file = tmp_path / "out" / "precious.txt"
    write_text(existing_file, ["keep me"])
    for write in (rulesift.write_tsv, rulesift.write_report):
        with pytest.raises(Exception, match="already exists"):
            write(table(spark, "a", [("x",)]), str(existing_file.parent))
    assert existing_file.read_text() == "keep me\n"


@pytest.mark.parametrize("as_text", [False, True])
def test_cleaning_saves_rows_rejects_and_profile(spark, tmp_path, as_text):
    source = str(tmp_path / "lines.parquet")
    make_line_table(spark, RAW_LINES).write.parquet(source)
    if as_text:
        source = write_text(tmp_path / "raw.tsv", RAW_LINES)
    cleaned = clean_file(
        spark, source, str(tmp_path / "out"), LAYOUT, single_file=as_text
    )

    assert cleaned.columns == ["code", "size"]
    assert has_same_rows(cleaned.table(spark), [("a", ""), ("a", "3"), ("b", "3")])
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert has_same_rows(
        rejected_df.select("line_text"),
        [(RAW_LINES[0],), (RAW_LINES[6],), (RAW_LINES[7],)],
    )
    profile_df = spark.read.parquet(str(tmp_path / "out" / "profile"))
    verdicts = [
        verdict for _, verdict in collect_sorted_tuples(profile_df, "col_no", "verdict")
    ]
    assert verdicts == ["key", "constant", "kept", "redundant", "denied", "kept"]
    assert collect_sorted_tuples(
        profile_file(spark, source, str(tmp_path / "report"), LAYOUT)
    ) == collect_sorted_tuples(profile_df)


def test_single_file_output_preserves_input_order(spark, tmp_path):
    write_text(tmp_path / "raw" / "1.tsv", ["a", "z", "y"])
    write_text(tmp_path / "raw" / "2.tsv", ["a", *["x"] * 9, "y"])
    clean_file(
        spark, str(tmp_path / "raw"), str(tmp_path), Layout(["a"]), single_file=True
    )
    (part_file,) = (tmp_path / "rows").glob("part-*")
    assert part_file.read_text().split() == ["a", "z", "y", *["x"] * 9, "y"]


def test_columns_before_profile_start_are_dropped_only_if_denylisted(spark):
    cleaned = rulesift.clean_table(
        make_line_table(spark, RAW_LINES[1:]), start=3, deny=["id"]
    )
    assert cleaned.columns == ["state", "code", "label", "note", "size"]


def test_cleaning_rejects_empty_paths_and_unknown_denylist_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="input path"):
        clean_file(spark, "", str(tmp_path), LAYOUT)
    with pytest.raises(ValueError, match="output path"):
        clean_file(spark, str(tmp_path), "", LAYOUT)
    with pytest.raises(ValueError, match="unknown columns"):
        Layout(["a"], deny=["b"])
