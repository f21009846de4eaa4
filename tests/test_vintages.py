"""The business table of any past moment can be read off its vintages."""

from pyspark.sql import functions as F

from regspark.plans import jobs
from regspark.plans.register import RegisterBuild
from regspark.session import materialize
from regspark.sources import extracts


def test_vintages_give_the_table_known_at_each_time(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    found = materialize(jobs.business_table_vintages(spark, data_dir))
    files = extracts.read_extract_files(spark, data_dir)
    rows = extracts.read_extract_rows(spark, data_dir)
    arrivals = sorted(r.arrived_at for r in files.collect())
    columns = ["opendata_id", "business_type", "created_on", "updated_on", "business_age"]
    for moment in {arrivals[0], *arrivals[3::5], arrivals[-1]}:
        known = found.where((F.col("known_from") <= F.lit(moment))
                            & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(moment))))
        table = RegisterBuild(files.where(F.col("arrived_at") <= F.lit(moment)), rows,
                              materialize_obs=False).business
        expected = sorted(map(tuple, table.select(columns).collect()))
        assert sorted(map(tuple, known.select(columns).collect())) == expected and expected
    # a stretch never starts with the state in which the one before it ended
    stretches = found.groupBy("opendata_id", "known_from").count()
    assert stretches.where("count > 1").isEmpty()
    joined = found.alias("a").join(found.alias("b"), (F.col("a.opendata_id") == F.col("b.opendata_id"))
                                   & (F.col("a.known_until") == F.col("b.known_from")))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    assert joined.where(same).isEmpty()
