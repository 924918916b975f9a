"""CSV parsing of the event export against Python's csv module, plus hand-written odd lines."""

from __future__ import annotations

import csv
import io
import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadenza.sources.csv_text import parse_lines
from cadenza.specs import CSV_FIELDS
from tests.conftest import data_root


def test_odd_fields(spark):
    # Made-up lines: quoted commas, doubled quotes, leading spaces, empty fields.
    lines = spark.createDataFrame([
        ("f.csv", 0, ",".join(CSV_FIELDS)),
        ("f.csv", 1, '"Band, The",Logged In,Ann,F,0,"O""Neil",1.5,free,"Town, RG",PUT,'
                     'NextSong,1.76507E+12,5,"Say ""hi""",200,1764559092360,7'),
        ("f.csv", 2, ",Logged Out,,,1,,,free,,GET,Home,,6,,200,1764559092361,"),
        ("f.csv", 3, "  lead,Logged In,Bo,M,2,Li,2.0,paid,X,PUT,NextSong,1.0,7,s,200,1,8"),
    ], "file_name string, line_no int, line string")
    rows = {r["line_no"]: r for r in parse_lines(lines).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["artist"] == "Band, The" and rows[1]["lastName"] == "O'Neil".replace("'", '"')
    assert rows[1]["song"] == 'Say "hi"' and rows[1]["registration"] == "1.76507E+12"
    assert rows[2]["artist"] is None and rows[2]["userId"] is None
    assert rows[3]["artist"] == "  lead"


def test_matches_python_csv_on_sample(spark):
    folder = os.path.join(data_root(), "sf0.001")
    lines = spark.read.parquet(f"{folder}/csv_lines.parquet")
    got = Counter(tuple(r[c] for c in CSV_FIELDS) for r in parse_lines(lines).collect())
    want = Counter()
    for r in lines.where("line_no >= 1").collect():
        fields = next(csv.reader(io.StringIO(r["line"])))
        fields += [""] * (len(CSV_FIELDS) - len(fields))
        want[tuple(f if f != "" else None for f in fields)] += 1
    assert got == want


FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"é字\'')), min_size=0, max_size=6)


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.lists(FIELD_TEXT, min_size=17, max_size=17), min_size=1, max_size=6))
def test_parse_matches_python_writer(spark, rows):
    lines = [("f.csv", 0, ",".join(CSV_FIELDS))]
    for i, fields in enumerate(rows, start=1):
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        lines.append(("f.csv", i, out.getvalue()))
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = sorted((tuple(r[c] for c in CSV_FIELDS) for r in parse_lines(df).collect()), key=repr)
    want = sorted((tuple(f if f != "" else None for f in fields) for fields in rows), key=repr)
    assert got == want
