"""Row filters are run as SQL by another engine: each row must meet exactly one."""

import duckdb
from pyspark.sql import functions as F

from snapfeed.runs.catalog import split_table_reads
from snapfeed.sources.split import choose_limits, split_table


def matches(path, conditions):
    """For each row the number of filters it meets, and for each filter its rows."""
    flags = [f"CASE WHEN {c} THEN 1 ELSE 0 END" for c in conditions]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    once = con.execute(f"SELECT count(*) FROM '{path}' WHERE {' + '.join(flags)} <> 1").fetchone()[0]
    return once, list(con.execute(f"SELECT {', '.join(f'coalesce(sum({f}), 0)::bigint' for f in flags)} FROM '{path}'").fetchone())


def test_every_row_of_every_table_is_in_one_even_part(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sides = {}
    for r in split_table_reads(spark, root).orderBy("part_no").collect():
        sides.setdefault((r["table_name"], r["side"]), []).append(r)
    assert len(sides) == 8
    for (table, side), parts in sides.items():
        assert [p["part_no"] for p in parts] == list(range(1, 9))
        stray, rows = matches(f"{root}/{table}_{side}.parquet", [p["condition"] for p in parts])
        assert stray == 0 and rows == [p["rows"] for p in parts] and sum(rows) == parts[0]["side_rows"]
        assert sum(rows) < 1000 or max(rows) * 8 <= 2 * sum(rows)


def test_hot_values_nulls_and_repeated_rows(spark, tmp_dir):
    n = F.col("id")
    rows = spark.range(4000).select(F.when(n % 3 > 0, F.lit("it's")).alias("a b"), F.when(n % 2 == 0, n % 50).alias("n"),
                                    F.when(n % 5 > 0, F.timestamp_seconds(n)).alias("at"))
    table = rows.unionByName(spark.range(2000).select(F.lit("z").alias("a b"), F.lit(1).alias("n"), F.lit(None).cast("timestamp").alias("at")))
    table.coalesce(1).write.parquet(f"{tmp_dir}/t")
    parts = split_table(spark.read.parquet(f"{tmp_dir}/t"), [], 6)
    stray, found = matches(f"{tmp_dir}/t/*.parquet", [c for _, c, _ in parts])
    assert stray == 0 and found == [r for _, _, r in parts] and sum(found) == 6000
    assert sorted(found)[-1] == 2000 and sorted(found)[-2] <= 2000  # equal rows can't be divided


def test_empty_and_tiny_tables(spark):
    empty = spark.createDataFrame([], "a int, b array<int>")
    assert split_table(empty, [], 3) == [(1, "1 = 1", 0), (2, "1 = 0", 0), (3, "1 = 0", 0)]
    assert choose_limits([(1,), (1,), (1,)], 3) == []
    assert choose_limits([(None,), (1,), (2,)], 3) == [(1,), (2,)]
