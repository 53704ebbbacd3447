"""CSV file readers on a small dirty file."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from propensity.sources.csv_files import read_csv_native, read_csv_stable, safe_names

# Made-up dirty file: a short row, a long row, a non-number, an empty category and an empty number.
DIRTY = "id,cat,x,y\n1,a,10,0\n2,b,20\n3,a,30,1,extra\n4,b,oops,1\n5,,50,0\n6,a,,1\n"
SCHEMA = T.StructType([T.StructField(n, t) for n, t in
                       [("id", T.IntegerType()), ("cat", T.StringType()), ("x", T.IntegerType()),
                        ("y", T.IntegerType())]])


@pytest.fixture()
def dirty_csv(tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text(DIRTY)
    return str(folder)


def test_native_reader_keeps_inferred_text_rows(spark, dirty_csv):
    inferred = read_csv_native(spark, dirty_csv)
    assert dict(inferred.dtypes)["x"] == "string"
    assert sorted(r.id for r in inferred.collect()) == [1, 4, 5, 6]
    typed = read_csv_native(spark, dirty_csv, schema=SCHEMA)
    assert sorted(r.id for r in typed.collect()) == [1, 5, 6]


def test_stable_reader_is_the_same_under_any_projection(spark, dirty_csv):
    df = read_csv_stable(spark, dirty_csv, SCHEMA)
    assert sorted(r.id for r in df.collect()) == [1, 5, 6]
    assert df.count() == 3
    assert df.select("cat").count() == 3
    rows = {r.id: (r.cat, r.x) for r in df.collect()}
    assert rows[5] == (None, 50) and rows[6] == ("a", None)


def test_unsafe_names_are_renamed_and_collisions_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`User ID` int, `Estimated.Salary` int")
    assert safe_names(df).columns == ["User_ID", "Estimated_Salary"]
    clash = spark.createDataFrame([(1, 2)], "`User ID` int, `User_ID` int")
    with pytest.raises(ValueError):
        safe_names(clash)
