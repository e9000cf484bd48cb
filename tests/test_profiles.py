import numpy as np
import pytest

from tarmac.plans import profiles
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_profile_keeps_its_stated_error(spark, folder, tmp_root):
    root = data_dir(folder)
    spans = [(2012, 2012), (2010, 2016), (1990, 1990)]
    found = profiles.profile_stage_years(spark, root, spans, tmp_root).collect()
    table = profiles.flights(spark, root).toPandas()
    columns = profiles.numeric_columns(profiles.flights(spark, root))
    assert len(found) == len(spans) * len(columns)
    exact_nulls = {c: profiles.flights(spark, root).where(f"{c} IS NOT NULL").groupBy("year").count().collect() for c in ("dep_delay", "air_time")}
    for row in found:
        rows = table[table.year.between(row.first_year, row.last_year)]
        values = np.sort(rows[row.column_name].dropna().to_numpy(float))
        assert row.rows == len(rows)
        if row.column_name in exact_nulls:
            assert row.non_null == sum(r["count"] for r in exact_nulls[row.column_name] if row.first_year <= r.year <= row.last_year)
        if not len(values):
            assert row[5:] == (None, None, 0, None, None, None)
            continue
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        assert row.distinct_values == pytest.approx(len(np.unique(values)), rel=0.1)
        for share, value in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            assert (values <= value).mean() >= share - 0.02 and (values < value).mean() <= share + 0.02


def test_a_new_year_reads_and_changes_only_itself(spark, sf0001, tmp_root):
    stage = profiles.flights(spark, sf0001)
    profiles.save_summaries(stage.where("year <> 2013"), tmp_root, [2012])
    first = spark.read.schema(profiles.SUMMARY).parquet(tmp_root).orderBy("column_name").collect()
    profiles.save_summaries(stage.where("year = 2013"), tmp_root, [2013])
    stored = spark.read.schema(profiles.SUMMARY).parquet(tmp_root)
    assert stored.where("year = 2012").orderBy("column_name").collect() == first
    apart = profiles.profile_spans(stored, ["dep_delay"], [(2012, 2013)]).first()
    once = profiles.profile_stage_years(spark, sf0001, [(2012, 2013)]).where("column_name = 'dep_delay'").first()
    assert apart[:7] == once[:7]
