"""Match folders as they lie in an archive: a property file and per-object CSVs below ``m<digits>``.

The property file gives the match row and names the objects; the CSV's folder tells the team. Folders are told
apart by name, so two folders that carry the same match id stay separate matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.archive import match_config_scan

RENAME_MAP = "match.objectRenameMap"
TEAM_TYPES = {"ball": 0, "home": 1, "away": 2}


def folder_name(path: str) -> Column:
    """The innermost path component 'm<digits>', or null."""
    parts = F.filter(F.split(F.col(path), r"[/\\]"), lambda p: p.rlike("^m[0-9]+$"))
    return F.try_element_at(parts, F.lit(-1))


def team_type(path: str) -> Column:
    """0, 1 or 2 for a file in a folder 'ball', 'home' or 'away', else null."""
    group = F.try_element_at(F.split(F.col(path), r"[/\\]"), F.lit(-2))
    return F.coalesce(*(F.when(group == name, F.lit(kind)) for name, kind in TEAM_TYPES.items()))


def folder_matches(properties: DataFrame) -> DataFrame:
    """One row per folder with a property file; of several files, the first by path counts."""
    first = (properties.withColumn("folder", folder_name("file_path")).filter("folder is not null")
             .groupBy("folder").agg(F.min_by("body", "file_path").alias("body"), F.min("file_path").alias("file_path")))
    config = match_config_scan(first).drop("file_path").columns
    return first.join(match_config_scan(first), "file_path").select("folder", "body", *config)


def named_objects(matches: DataFrame) -> DataFrame:
    """(folder, object_id, alias, name) from the line that maps sensors to ``{id:alias:name}`` entries, as written."""
    lines = F.split(F.regexp_replace("body", r"^﻿", ""), r"\r?\n")
    line = F.get(F.filter(lines, lambda l: F.trim(F.substring_index(l, "=", 1)) == RENAME_MAP), 0)
    entries = matches.select("folder", F.posexplode(F.split(F.regexp_replace(line, r"^[^=]*=\s*\"?", ""), "%")).alias("place", "entry"))
    part = [F.regexp_extract("entry", r"^\s*\{([^:}]*):([^:}]*):(.*)\}", k) for k in (1, 2, 3)]
    found = entries.select("folder", "place", F.trim(part[0]).try_cast("int").alias("object_id"), part[1].alias("alias"), part[2].alias("name"))
    first = F.min_by(F.struct("alias", "name"), "place")  # an id named twice keeps its first entry
    return found.filter("object_id is not null").groupBy("folder", "object_id").agg(first.alias("_n")).select("folder", "object_id", "_n.*")


def unusable_folders(samples: DataFrame, properties: DataFrame) -> DataFrame:
    """(folder, reason) of every folder that can't give events."""
    matches = folder_matches(properties).select("folder", "match_id", "kickoff", F.lit(True).alias("has_properties"))
    folders = samples.select(folder_name("file_path").alias("folder")).filter("folder is not null").distinct()
    reason = (F.when(F.col("has_properties").isNull(), "no property file").when(F.col("match_id").isNull(), "no match id")
              .when(F.col("kickoff").isNull(), "no kick-off"))
    return folders.join(matches, "folder", "full").select("folder", reason.alias("reason")).filter("reason is not null")
