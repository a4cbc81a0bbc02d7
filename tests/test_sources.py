import pytest

from snapfeed.sources.export import SnapshotExport
from snapfeed.sources.pair import PairError, project_pair, read_pair


def test_projection_drops_old_only_columns_and_takes_new_types(spark):
    old = spark.createDataFrame([(1, "x", "legacy")], "id int, name string, gone string")
    new = spark.createDataFrame([(1, "y")], "id long, name string")
    o, n = project_pair(old, new, ["id", "name"])
    assert o.columns == n.columns == ["id", "name"]
    assert dict(o.dtypes)["id"] == "bigint"


def test_added_column_fails_before_any_job(spark):
    old = spark.createDataFrame([(1,)], "id long")
    new = spark.createDataFrame([(1, "n")], "id long, added string")
    with pytest.raises(PairError) as err:
        project_pair(old, new, ["id", "added"])
    assert err.value.added_columns == ["added"]


def test_missing_side_fails(spark, tmp_dir):
    spark.createDataFrame([(1,)], "id long").write.parquet(f"{tmp_dir}/t_new.parquet")
    with pytest.raises(PairError) as err:
        read_pair(SnapshotExport(spark, tmp_dir), "s", "t", ["id"])
    assert err.value.missing_side == "old"


def test_names_with_spaces_and_case(spark, tmp_dir):
    df = spark.createDataFrame([(1, "a")], "`Note Id` long, `Body` string")
    df.write.parquet(f"{tmp_dir}/Audit Notes_old.parquet")
    df.write.parquet(f"{tmp_dir}/Audit Notes_new.parquet")
    o, n = read_pair(SnapshotExport(spark, tmp_dir), "core", "Audit Notes", ["Note Id", "Body"])
    assert o.columns == ["Note Id", "Body"] and n.count() == 1
