"""Published layers equal the tables built one by one, in the same order."""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F
from taxastat.sources.ordinal import read_parquet_ordered
from taxastat.sources.sinks import new_version, published_layers, replace_layer, write_table


def stored_rows(spark, path, columns):
    """Rows of a written layer in stored order (files in path order, rows in file order)."""
    return [tuple(r) for r in read_parquet_ordered(spark, path).orderBy("ord").select(*columns).collect()]


def built_rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_a_stopped_run_leaves_the_layer_before_it(spark, scratch):
    rows = [spark.createDataFrame([(k,)], "n long") for k in range(3)]
    assert published_layers(spark, scratch) == {}
    replace_layer(rows[0], scratch, "a")
    broken = rows[1].select(F.raise_error(F.lit("stopped")).cast("long").alias("n"))
    with pytest.raises(Exception, match="stopped"):
        replace_layer(broken, scratch, "a")
    write_table(rows[1], scratch, new_version("a"))  # written, but the run stopped before the switch
    read = lambda layer: spark.read.parquet(published_layers(spark, scratch)[layer])
    assert read("a").first()["n"] == 0
    replace_layer(read("a").union(rows[2]), scratch, "a")
    assert sorted(r["n"] for r in read("a").collect()) == [0, 2]
