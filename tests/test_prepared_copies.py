"""The prepared join's sorted copies."""

import json

from pyspark.sql import DataFrameWriter

from dimflow.plans import prepare


def test_both_copies_come_from_one_sort(spark, tmp_path, monkeypatch):
    dump = spark.range(200).selectExpr(
        "concat('device-', lpad(id * 7 % 50, 2, '0')) _id", "'ip' ip", "'cpu' m_label", "1D m_max", "cast(id as double) m_val",
        "id m_time", "'d' d_desc", "'h' optx_hostname", "'m' device",
    )
    write_json, sorted_rows, kept = DataFrameWriter.json, [], []

    def watched(writer, *args, **kwargs):
        sorted_rows.append(writer._df)
        kept.append(writer._df.storageLevel.useDisk)
        write_json(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "json", watched)
    prepare.write_prepared(spark, prepare.split_dump(dump), str(tmp_path / "out"))
    assert kept == [True] and not sorted_rows[0].storageLevel.useDisk  # and given back afterwards
    parts = sorted((tmp_path / "out" / "canonical_json").glob("part-*"))
    ids = [json.loads(line)["_id"] for part in parts for line in part.read_text().splitlines()]
    assert len(ids) == 200 and ids == sorted(ids)
