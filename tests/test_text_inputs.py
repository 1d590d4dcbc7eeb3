"""Typed reading of text files, and the account of a folder of landed files; all content is made up for the test."""

import gzip
import json

import pytest

from urbanflow.schemas import struct
from urbanflow.sources.text_inputs import TextInput, column_counts, import_text

STOPS = "stop_id STRING, stop_name STRING, stop_lat DOUBLE, zone INT"


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16"])
def test_text_is_typed_and_kept_as_it_stands(spark, tmp_path, encoding):
    text = (
        'stop_id,stop_name,stop_lat,zone\n'
        '1," Praça, ""Nova""\nlinha 2 ",41.152731,3\n'
        '2,,,\n'
        '3,"",-0.5,x\n'
        '4,Sé,41.1,2,more\n'
        '2,,,\n')
    (tmp_path / "stops.txt").write_bytes(text.encode(encoding))
    table, unreadable = import_text(spark, str(tmp_path / "stops.txt"), TextInput(STOPS, encoding), str(tmp_path / "out"))
    assert table.schema.simpleString() == "struct<stop_id:string,stop_name:string,stop_lat:double,zone:int>"
    assert sorted(map(tuple, table.collect())) == [
        ("1", ' Praça, "Nova"\nlinha 2 ', 41.152731, 3), ("2", None, None, None), ("2", None, None, None)]
    assert sorted(r[0] for r in unreadable.collect()) == ['3,"",-0.5,x', "4,Sé,41.1,2,more"]
    counts = {r.column_name: (r.row_count, r.filled, r.distinct_values) for r in column_counts({"stops": table}).collect()}
    assert counts == {"stop_id": (3, 3, 2), "stop_name": (3, 1, 1), "stop_lat": (3, 1, 1), "zone": (3, 1, 1)}


def test_another_header_fails(spark, tmp_path):
    (tmp_path / "stops.txt").write_text("stop_id,stop_lat,stop_name,zone\n1,41.1,Sé,2\n")
    with pytest.raises(Exception, match="header|CSV"):
        import_text(spark, str(tmp_path / "stops.txt"), TextInput(STOPS), str(tmp_path / "out"))
