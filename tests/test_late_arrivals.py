"""Jobs take up what arrives after they have run."""

import os
from touchline.plans import events


def test_archive_query_sees_new_files(spark, sf0001, tmp_path):
    for name in ["match_log", "roster_log"]:
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    samples = spark.read.parquet(f"{sf0001}/tracking_samples.parquet")
    folder = str(tmp_path / "tracking_samples.parquet")
    samples.where("object_id % 2 = 0").write.parquet(folder)
    before = events.kinematics_job(spark, str(tmp_path)).count()
    samples.where("object_id % 2 = 1").write.mode("append").parquet(folder)
    assert events.kinematics_job(spark, str(tmp_path)).count() > before
    assert not spark.sparkContext._jsc.getPersistentRDDs()
