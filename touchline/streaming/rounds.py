"""Live events in rounds: each micro-batch releases what no late record can change any more, and the batch operators
run on it.

A record waits until the feed of its match is two minutes past its event time. Released records meet a small
carried state: the last two samples of every track, the nearest-player records of possession batches that are still open,
and each match's last holder. So a round costs what its records cost, however long the match has run, and its
work is spread like that of any batch job.

State and sinks are numbered by micro-batch. A repeated micro-batch replaces its own rows. When a finite run ends,
:meth:`Rounds.finish` writes what the waiting records give so far under the next number; the next micro-batch takes them up
again and replaces that part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.keys import object_key
from touchline.functions.timefmt import WIRE_FORMAT, format_event_time
from touchline.operators import asof, possession, zones
from touchline.operators.kinematics import kinematics
from touchline.operators.tracks import CHUNK, time_chunk
from touchline.sources import feed
from touchline.sources.changelog import latest_table_version
from touchline.streaming.jobs import LiveRun, start

HOLD_SECONDS = 120
SAMPLE = "match_id bigint, object_id int, ts timestamp, seq bigint, x double, y double, z double"
WAITING = f"{SAMPLE}, h bigint"
CLOCK = "match_id bigint, ts timestamp, received timestamp"
NEAREST = f"{SAMPLE}, ball_ts timestamp, ball_seq bigint, distance double"
WINNER = ("match_id bigint, batch_id bigint, batch_start timestamp, object_id int, records bigint, batch_records bigint, "
          "last_ts timestamp")
BOARD = ("match_id bigint, last_ts timestamp, holder struct<batch_start:timestamp,batch_id:bigint,object_id:int,name:string,since:timestamp>, "
         "on_pitch struct<ts:timestamp,seq:bigint,state:int>, in_left_half struct<ts:timestamp,seq:bigint,state:int>, "
         "goal_left_entries bigint, goal_right_entries bigint, home_batches bigint, team_batches bigint")
PUBLISHED = "topic string, key string, value string"
MODES = {"possession_events": "time", "possession_count_events": "count"}
STATE = {"waiting": WAITING, "clock": CLOCK, "tails": SAMPLE, "open_time": NEAREST, "open_count": NEAREST,
         "winner_time": WINNER, "winner_count": WINNER, "board": BOARD}


@dataclass
class Rounds:
    """One live job that keeps ``outputs`` (names of sinks) up to date."""

    run: LiveRun
    name: str
    outputs: tuple[str, ...]
    matches: DataFrame
    roster: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.run.spark

    def _folder(self) -> str:
        return self.run.path("rounds", self.name)

    def _state(self, version: int | None, part: str) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], STATE[part])
        return self.spark.read.schema(STATE[part]).parquet(f"{self._folder()}/v={version}/{part}")

    def query(self, available_now: bool = True):
        """Start the stream."""
        return start(self.run, self.run.feed(), self.name, foreach_batch=self._round, available_now=available_now)

    def finish(self) -> None:
        """Write what the waiting records give if no other record comes."""
        last = latest_table_version(self.spark, self._folder())
        if last is not None:
            waiting = self._state(last, "waiting")
            self._detect(last, last + 1, _first_deliveries(waiting), None)

    def sink(self, output: str) -> DataFrame:
        """All rows of one output, with the micro-batch that wrote them; published records in the order they left."""
        path = self.run.path("sinks", output)
        if output == "published":
            read = self.spark.read.schema(f"{PUBLISHED}, batch bigint").json(path)
            place = {"_file": F.col("_metadata.file_path"), "_start": F.col("_metadata.file_block_start"), "_line": F.monotonically_increasing_id()}
            return read.withColumns(place).orderBy("topic", "key", "batch", *place).drop(*place)
        return self.spark.read.option("basePath", path).parquet(f"{path}/batch=*")

    def board(self) -> DataFrame:
        """One current row per match."""
        return self.spark.read.parquet(self.run.path("sinks", "board", f"batch={latest_table_version(self.spark, self._folder()) + 1}"))

    def _round(self, batch: DataFrame, batch_id: int) -> None:
        last = latest_table_version(self.spark, self._folder(), below=batch_id)
        folder = f"{self._folder()}/v={batch_id}"

        def saved(df: DataFrame, part: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{folder}/{part}")
            return self.spark.read.schema(df.schema).parquet(f"{folder}/{part}")

        parsed = saved(feed.parse_feed(batch).select(
            "match_id", "object_id", "ts", "seq", "x", "y", F.coalesce("z", F.lit(0.0)).alias("z"), "received", "reason", "valid",
            F.xxhash64("record_key", "payload").alias("h"), "record_key", F.when(~F.col("valid"), F.col("payload")).alias("payload")), "parsed")
        if "quarantine" in self.outputs:
            self._write("quarantine", batch_id, feed.feed_quarantine(parsed))
        before = self._state(last, "clock")
        arrived = (parsed.filter("valid").join(_limits(before), "match_id", "left")
                   .filter(F.col("limit").isNull() | (F.col("ts") >= F.col("limit"))))
        clock = saved(before.unionByName(parsed.filter("valid").select("match_id", "ts", "received"))
                      .groupBy("match_id").agg(F.max("ts").alias("ts"), F.max("received").alias("received")), "clock")
        columns = [c.name for c in self._state(None, "waiting").schema]
        due = (self._state(last, "waiting").unionByName(arrived.select(*columns)).join(_limits(clock), "match_id")
               .withColumn("due", F.col("ts") < F.col("limit")))
        due = saved(due.select(*columns, "due"), "due")
        saved(due.filter("not due").drop("due"), "waiting")
        released = saved(_first_deliveries(due.filter("due")), "released")
        for part, state in self._detect(last, batch_id, released, clock).items():
            saved(state, part)
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()

    def _write(self, output: str, batch_id: int, rows: DataFrame) -> DataFrame:
        path = self.run.path("sinks", output, f"batch={batch_id}")
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _detect(self, last: int | None, batch_id: int, released: DataFrame, clock: DataFrame | None) -> dict[str, DataFrame]:
        """Write the round's rows of every output; return the state for the next round. Without a clock, the feed has ended."""
        want, state = set(self.outputs), {}
        detailed, timed = bool(want & {"board", "published"}), bool(want & {"board", "published", "possession_counts"})
        tails = self._state(last, "tails")
        samples = tails.unionByName(released)
        if clock is not None:
            state["tails"] = _last_samples(samples)
        balls = asof.ball_samples(released, self.roster)
        if "zone_flags" in want:
            names = self.roster.select("match_id", "object_id", "name")
            flags = zones.add_zone_flags(zones.attach_pitch(balls.join(names, ["match_id", "object_id"]), self.matches))
            self._write("zone_flags", batch_id, flags.select("match_id", "object_id", "ts", "seq", "x", "y", "name", *zones.FLAG_COLUMNS))
        found = {}
        if detailed or "zone_events" in want:
            tracks = zones.attach_pitch(asof.ball_samples(samples, self.roster), self.matches).withColumn(CHUNK, time_chunk("ts"))
            known = tails.select("match_id", "object_id", "seq")
            found["zone_events"] = self._write("zone_events", batch_id, zones.zone_events(zones.add_zone_flags(tracks)).join(
                known, ["match_id", "object_id", "seq"], "left_anti"))
        if want & {"kinematics", "published"}:
            # Rows start with a track's third sample, so the two carried ones give none.
            found["kinematics"] = self._write("kinematics", batch_id, kinematics(samples.withColumn(CHUNK, time_chunk("ts"))))
        modes = {o: m for o, m in MODES.items() if o in want or timed and m == "time"}
        if modes or "nearest" in want:
            pairs = asof.ball_player_asof(samples, balls)
            nearest = self._write("nearest", batch_id, asof.nearest_player(asof.players_near_ball(pairs)).select(*asof.NEAREST_COLUMNS))
        won = {}
        for output, mode in modes.items():
            records = self._state(last, f"open_{mode}").unionByName(nearest)
            batches = possession.possession_batches(records, mode)
            ended = _ended_batches(batches, mode, clock)
            counts = possession.possession_counts(batches.join(ended, ["match_id", "batch_id"], "left_semi"))
            if mode == "time" and "possession_counts" in want:
                self._write("possession_counts", batch_id, counts.select("match_id", F.col("batch_start").alias("window_start"), "object_id", "records"))
            winners = won[mode] = self._write(f"winners_{mode}", batch_id, possession.dominant_player(counts))
            previous = self._state(last, f"winner_{mode}")
            both = previous.unionByName(winners)
            changes = possession.possession_changes(both).filter("batch_id >= 0")
            found[output] = self._write(output, batch_id, possession.possession_events(changes, self.roster, ("batch_start", "batch_id")))
            if clock is None:
                continue
            # The carried winner gets a number before all others of the next round.
            columns = [c.name for c in previous.schema if c.name != "match_id"]
            state[f"winner_{mode}"] = both.groupBy("match_id").agg(
                F.max_by(F.struct(*columns), F.struct("batch_start", "batch_id")).alias("_w")).select("match_id", "_w.*").withColumn(
                "batch_id", F.lit(-1).cast("bigint")).select(*previous.columns)
            open_ = batches.join(ended, ["match_id", "batch_id"], "left_anti").select("match_id", "ball_seq")
            state[f"open_{mode}"] = records.join(open_, ["match_id", "ball_seq"], "left_semi")
        if "board" in want:
            reached = self._state(last, "clock") if clock is None else clock
            board = _merged_board(self._state(last, "board"), reached, found["zone_events"], found["possession_events"], won["time"], self.roster)
            state["board"] = self._write("board", batch_id, board)
        if "published" in want:
            events = keyed_events(found["zone_events"], found["possession_events"], found["kinematics"])
            (events.orderBy("topic", "key", "ts", "seq").select("topic", "key", "value").write.mode("overwrite")
             .partitionBy("topic").json(self.run.path("sinks", "published", f"batch={batch_id}")))
        return state


def _limits(clock: DataFrame) -> DataFrame:
    """Until when each match is settled. The delivery time keeps a record with a date in the future from settling all others."""
    reached = F.least("ts", F.coalesce("received", "ts"))
    return clock.select("match_id", (reached - F.expr(f"interval {HOLD_SECONDS} seconds")).alias("limit"))


def _first_deliveries(records: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("seq", "x", "y", "z"), "seq")
    return records.groupBy("match_id", "object_id", "ts", "h").agg(first.alias("_r")).select("match_id", "object_id", "ts", "_r.*")


def _last_samples(samples: DataFrame) -> DataFrame:
    latest = Window.partitionBy("match_id", "object_id").orderBy(F.desc("ts"), F.desc("seq"))
    return samples.withColumn("_n", F.row_number().over(latest)).filter("_n <= 2").drop("_n")


def _ended_batches(batches: DataFrame, mode: str, clock: DataFrame | None) -> DataFrame:
    """(match_id, batch_id) of the batches that no further record can join."""
    sizes = batches.groupBy("match_id", "batch_id").agg(F.count("*").alias("size"), F.max("batch_start").alias("batch_start"))
    if clock is None:
        ended = sizes
    elif mode == "count":
        ended = sizes.filter(F.col("size") == possession.CAPACITY)
    else:
        ended = sizes.join(_limits(clock), "match_id").filter(F.col("batch_start") + F.expr("interval 1 second") <= F.col("limit"))
    return ended.select("match_id", "batch_id")


def _merged_board(board: DataFrame, clock: DataFrame, zone: DataFrame, held: DataFrame, winners: DataFrame, roster: DataFrame) -> DataFrame:
    """The board with a round's events: later states replace earlier ones, counts add up."""
    def rows(source: DataFrame, **values) -> DataFrame:
        return source.select("match_id", *(values[c.name].cast(c.dataType).alias(c.name) if c.name in values else
                                           F.lit(None).cast(c.dataType).alias(c.name) for c in board.schema if c.name != "match_id"))

    def state_of(event: str):
        return F.when(F.col("event_type") == event, F.struct("ts", "seq", F.col("event_state").alias("state")))

    def entry(event: str):
        return F.when((F.col("event_type") == event) & (F.col("event_state") == 1), 1)

    teams = winners.join(roster.filter("object_type in (1, 2)").select("match_id", "object_id", "object_type"), ["match_id", "object_id"])
    parts = [
        rows(clock, last_ts=F.col("ts")),
        rows(zone, on_pitch=state_of("ISONPITCH"), in_left_half=state_of("ISPITCHLEFT"), goal_left_entries=entry("ISGOALLEFT"),
             goal_right_entries=entry("ISGOALRIGHT")),
        rows(held, holder=F.struct("batch_start", "batch_id", "object_id", "name", F.col("ts").alias("since"))),
        rows(teams, home_batches=F.when(F.col("object_type") == 1, 1), team_batches=F.lit(1))]
    for part in parts:
        board = board.unionByName(part)
    latest, counts = ["last_ts", "holder", "on_pitch", "in_left_half"], ["goal_left_entries", "goal_right_entries", "home_batches", "team_batches"]
    return board.groupBy("match_id").agg(*(F.max(c).alias(c) for c in latest), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))


def keyed_events(zone: DataFrame, held: DataFrame, moves: DataFrame) -> DataFrame:
    """(topic, key, value, ts, seq): events as the JSON records that consumers read; ts and seq give their order."""
    def records(events: DataFrame, topic: str, key, order: tuple[str, str], **fields) -> DataFrame:
        value = F.to_json(F.struct(*(c.alias(n) for n, c in fields.items())), {"ignoreNullFields": "false"})
        return events.select(F.lit(topic).alias("topic"), key.cast("string").alias("key"), value.alias("value"),
                             F.col(order[0]).alias("ts"), F.col(order[1]).alias("seq"))

    time, match, player = format_event_time("ts", WIRE_FORMAT), F.col("match_id"), F.col("object_id")
    return (records(zone, "fbBallInZoneEvent", match, ("ts", "seq"), ts=time, eventtype=F.col("event_type"), eventState=F.col("event_state"),
                    playerId=player, matchId=match, playerKey=F.col("object_key"))
            .union(records(held, "fbBallPossession", match, ("batch_start", "batch_id"), TS=time, EVENTTYPE=F.col("event_type"),
                           PLAYERID=player, MATCHID=match, PLAYERKEY=F.col("object_key"), NAME=F.col("name"), ALIAS=F.col("alias"),
                           OBJECTTYPE=F.col("object_type")))
            .union(records(moves, "fbAdvancedInfos", object_key(), ("ts", "seq"), ts=time, velocity=F.col("velocity"),
                           acceleration=F.col("acceleration"), distance=F.col("distance"), directionVector=F.array("dx", "dy", "dz"),
                           id=player, matchid=match)))
