"""Shared inputs of the archive jobs, read once per job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.asof import ball_player_asof, nearest_player, objects_of_type, players_near_ball
from touchline.session import delete_work_dir, new_work_dir, size_tasks, use_utc
from touchline.sources.archive import archive_positions
from touchline.sources.changelog import current_matches, current_roster
from touchline.sources.tables import read_table, table_bytes


@dataclass
class Archive:
    """Lazily built relations of one archive folder.

    What a query needs several times is written once to a run folder below the checkpoint folder, so the archive
    itself is scanned once. Used as a context manager, the archive deletes its run folder at the end;
    without, the folder stays for results that are read later.
    """

    spark: SparkSession
    root: str

    def __post_init__(self):
        use_utc(self.spark)

    def __enter__(self) -> Archive:
        return self

    def __exit__(self, *_) -> None:
        if "run_folder" in self.__dict__:
            delete_work_dir(self.spark, self.run_folder)

    @cached_property
    def run_folder(self) -> str:
        return new_work_dir(self.spark, "archive-run")

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """``df``, computed once into the run folder and read from there."""
        df.write.parquet(f"{self.run_folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.run_folder}/{name}")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def samples(self) -> DataFrame:
        size_tasks(self.spark, table_bytes(self.spark, self.root, "tracking_samples"))
        return self.table("tracking_samples")

    @cached_property
    def matches(self) -> DataFrame:
        return current_matches(self.table("match_log"))

    @cached_property
    def roster(self) -> DataFrame:
        return current_roster(self.table("roster_log"))

    @cached_property
    def scan_positions(self) -> DataFrame:
        """Usable positions for single-pass queries: not persisted, so their
        filters (a match, a sensor) are pushed into the archive scan."""
        return archive_positions(self.samples, self.matches, zero_z=True, keep_pitch=True)

    @cached_property
    def positions(self) -> DataFrame:
        """Usable positions, null height read as 0, with the pitch size attached.

        Not persisted: a cache would outlive the query and hide files that arrive later. A sample without
        an object belongs to no track; as none is left, the branches of the track helpers share one scan.
        """
        return archive_positions(self.samples.filter(F.col("object_id").isNotNull()), self.matches, zero_z=True, keep_pitch=True)

    @cached_property
    def saved_positions(self) -> DataFrame:
        """Positions for the lookups around the ball, which read them in several branches."""
        return self.saved(self.positions.select("match_id", "object_id", "ts", "seq", "x", "y", "z"), "positions")

    def tracks(self, *types: int) -> DataFrame:
        """Positions of the objects with one of these roster types.

        They are chosen before the shuffle into track order, so only their rows move, and a roster too
        large to broadcast can't leave whole tracks in one task.
        """
        return archive_positions(objects_of_type(self.samples, self.roster, list(types)), self.matches,
                                 zero_z=True, keep_pitch=True)

    @cached_property
    def balls(self) -> DataFrame:
        return self.tracks(0)

    @cached_property
    def pairs(self) -> DataFrame:
        positions = self.saved_positions
        return ball_player_asof(positions, objects_of_type(positions, self.roster, [0]))

    def near(self, radius: float = 3.0, tolerance_seconds: float | None = None) -> DataFrame:
        return players_near_ball(self.pairs, radius, tolerance_seconds)

    @cached_property
    def nearest(self) -> DataFrame:
        """Nearest-player records: one row per ball sample with a holder."""
        return self.saved(nearest_player(self.near()), "nearest")
