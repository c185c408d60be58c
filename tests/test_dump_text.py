"""Parsing raw dump lines: hand-made lines covering each rule."""

from dimflow.sources import dump_text

HEADER = "_id|ip|m_label|m_max|m_val|m_time|d_desc|optx_hostname|device"


def test_line_rules(spark):
    # made-up dump lines for the test, one per parsing rule
    lines = [
        ("f1", 1, "\ufeff" + HEADER),
        ("f1", 2, "dev-a:1|10.0.0.1|cpu.util|100|12.5|1769990506|desc|host|model"),
        ("f1", 3, 'dev-a:2|10.0.0.1|cpu.util|1e2|-3.5E-1|1769990506.9|"a|b"|host|model\r'),
        ("f1", 4, "\r"),
        ("f1", 5, ""),
        ("f1", 6, "dev-a:3|10.0.0.1|cpu.util|100|n/a|1769990506|d|h|m"),
        ("f1", 7, "dev-a:4|10.0.0.1|cpu.util|100|NaN|1769990506|d|h|m"),
        ("f1", 8, "dev-a:5|10.0.0.1|cpu.util|100|1|1769990506|d|h"),
        ("f1", 9, "dev-a:6|10.0.0.1|cpu.util|100|1|1769990506|d|h|m|extra"),
        ("f1", 10, "0001234||||||||"),
        ("f2", 1, HEADER),
        ("f2", 2, "x|y|z|.5|5.|0|||"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no long, line string")
    parsed = {(r.file, r.line_no): r for r in dump_text.parse_lines(df).collect()}
    assert parsed[("f1", 1)].status == "header" and parsed[("f1", 1)].has_bom
    assert parsed[("f2", 1)].status == "header" and not parsed[("f2", 1)].has_bom
    r2 = parsed[("f1", 2)]
    assert r2.status == "good" and r2.m_max == 100.0 and r2.m_val == 12.5 and r2.m_time == 1769990506
    r3 = parsed[("f1", 3)]
    assert r3.status == "good" and r3.d_desc == "a|b" and r3.m_max == 100.0 and r3.m_val == -0.35
    assert r3.m_time == 1769990506 and r3.device == "model"
    assert parsed[("f1", 4)].status == "empty" and parsed[("f1", 5)].status == "empty"
    assert parsed[("f1", 6)].status == "bad_number" and parsed[("f1", 7)].status == "bad_number"
    assert parsed[("f1", 8)].status == "field_count" and parsed[("f1", 9)].status == "field_count"
    r10 = parsed[("f1", 10)]
    assert r10.status == "good" and r10._id == "0001234" and r10.ip is None and r10.m_val is None
    r12 = parsed[("f2", 2)]
    assert r12.status == "good" and r12.m_max == 0.5 and r12.m_val == 5.0 and r12.m_time == 0
    quality = {r.file: r for r in dump_text.line_quality(dump_text.parse_lines(df)).collect()}
    q = quality["f1"]
    assert (q.lines, q.good, q.bad, q.empty, q.has_bom) == (10, 3, 4, 2, True)
    assert q.lines == 1 + q.good + q.bad + q.empty


def test_read_dump_files_round_trip(spark, tmp_path):
    # made-up dump file for the test, with a byte-order mark, CRLF endings and an empty line
    text = "\ufeff" + HEADER + "\r\n" + "k:1|1.1.1.1|m|1|2|3|d|h|x\r\n" + "\r\n" + "k:2|1.1.1.1|m|1|2|3|d|h|x\r\n"
    (tmp_path / "dump-a.txt").write_bytes(text.encode("utf-8"))
    rows = dump_text.read_dump_files(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.file, r.line_no) for r in rows] == [("dump-a.txt", i) for i in range(1, 5)]
    parsed = dump_text.parse_lines(dump_text.read_dump_files(spark, str(tmp_path)))
    q = dump_text.line_quality(parsed).collect()[0]
    assert (q.lines, q.good, q.bad, q.empty, q.has_bom) == (4, 2, 0, 1, True)


def test_lines_of_a_file_in_many_splits_keep_their_numbers(spark, tmp_path):
    # a made-up file for the test, read in splits of a hundred bytes, beside one without a byte-order mark or final line break
    lines = [HEADER] + [f"k:{at}|1.1.1.1|m|1|2|3|{'d' * (at % 50)}|h|x" for at in range(2000)]
    (tmp_path / "long.txt").write_text("\ufeff" + "\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "short.txt").write_text("\n".join(lines[:3]), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = dump_text.read_dump_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    numbered = {(row.file, row.line_no): row.line for row in rows}
    expected = {("long.txt", at): line for at, line in enumerate(lines, 1)} | {("short.txt", at): line for at, line in enumerate(lines[:3], 1)}
    assert numbered == expected | {("long.txt", 1): "\ufeff" + HEADER}
