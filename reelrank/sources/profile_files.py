"""Read and write profiles as JSON objects that map movie ID to rating.

A standalone ``NAME.json`` file takes precedence if the folder has one, so the last write to that file wins. All other
profiles are packed into JSON Lines files in a subfolder, which scales to large numbers of profiles. Each line holds
the profile name and one ``part`` of the ``n_parts`` objects that make up the profile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    forall,
    from_json,
    isnotnull,
    length,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    nullif,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from reelrank.functions.text import matches
from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import with_global_row_number
from reelrank.runtime import HOT_KEY_ROWS
from reelrank.sources.files import join_path
from reelrank.sources.scratch import stage
from reelrank.sources.tables import create_empty_table
from reelrank.sources.text_files import (
    has_entry_with_suffix,
    is_valid_file_name,
    list_folder,
    read_files,
    write_files,
)
from reelrank.sources.versions import VersionedOutput, save_table

_FILE_SUFFIX = ".json"
_PACKED_SCHEMA = "profile string, part bigint, n_parts bigint, body string"

# Grammar for a flat JSON object. Spark's parser alone would accept trailing text after the object.
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_PATTERN = r'"[^"]*+"'
_ENTRY_PATTERN = rf"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_NUMBER_PATTERN}|{_STRING_PATTERN}){_WHITESPACE_PATTERN}"
_FLAT_OBJECT_PATTERN = rf"{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:{_ENTRY_PATTERN}(?:,{_WHITESPACE_PATTERN}{_ENTRY_PATTERN})*+)?\}}{_WHITESPACE_PATTERN}"
_MOVIE_ID_PATTERN = r"[0-9]{1,18}"


def parse_profile_files(files: DataFrame) -> DataFrame:
    """Parse the ``.json`` files, adding ``profile``, ``entries`` and ``valid`` columns.

    A valid file is a single object whose keys are movie IDs and whose values are finite numbers, optionally quoted.
    """

    def is_valid_entry(entry: Column) -> Column:
        is_finite = F.abs(entry["value"].try_cast("double")) < float("inf")
        return (
            matches(entry["key"], _MOVIE_ID_PATTERN)
            & matches(entry["value"], _NUMBER_PATTERN)
            & is_finite
        )

    name = col("file_name")
    entries = when(
        matches(col("body"), _FLAT_OBJECT_PATTERN),
        map_entries(from_json("body", "map<string, string>")),
    )
    return (
        files.where(name.endswith(_FILE_SUFFIX))
        .withColumns(
            {
                "profile": substring(name, 1, length(name) - len(_FILE_SUFFIX)),
                "entries": entries,
            }
        )
        .withColumn("valid", coalesce(forall("entries", is_valid_entry), lit(False)))
    )


def extract_ratings(parsed: DataFrame) -> DataFrame:
    """Extract ratings from valid files, keeping the last entry per profile and movie."""
    entries = parsed.select(
        "profile",
        posexplode(when(col("valid"), col("entries"))).alias("place", "entry"),
    )
    return entries.groupBy(
        "profile", col("entry.key").cast("bigint").alias("movie_id")
    ).agg(max_by(col("entry.value").cast("double"), "place").alias("rating"))


def get_invalid_files(parsed: DataFrame) -> DataFrame:
    """Return the name and body of each file that failed validation."""
    return parsed.where(~col("valid")).select("file_name", "body")


def profile_listing(parsed: DataFrame) -> DataFrame:
    """List profiles numbered in file name order, with a rating count for each valid profile."""
    movie_ids = array_distinct(
        transform("entries", lambda entry: entry["key"].try_cast("bigint"))
    )
    profiles = parsed.groupBy("profile", "file_name").agg(
        bool_and("valid").alias("valid"),
        F.sum(when(col("valid"), size(movie_ids))).cast("int").alias("n_ratings"),
    )
    numbered = with_global_row_number(profiles, ["file_name"], "list_position")
    return numbered.select("profile", "list_position", "valid", "n_ratings")


def serialize_profiles(ratings: DataFrame) -> DataFrame:
    """Serialize each profile into ``n_parts`` JSON objects of bounded size, each with a ``part`` and ``body``."""
    n_parts = ceil(count("*") / HOT_KEY_ROWS.of(ratings.sparkSession))
    hot_profiles = stage(
        ratings.groupBy("profile")
        .agg(n_parts.alias("n_parts"))
        .where(col("n_parts") > 1)
    )
    entries = sort_array(
        collect_list(when(isnotnull("movie_id"), struct("movie_id", "rating")))
    )
    return (
        lookup_join(ratings, hot_profiles, "profile", "left")
        .fillna(1, "n_parts")
        .groupBy(
            "profile", pmod(xxhash64("movie_id"), "n_parts").alias("part"), "n_parts"
        )
        .agg(to_json(map_from_entries(entries)).alias("body"))
    )


class LoadedProfiles:
    """Profiles parsed once from ``file_name`` and ``body`` rows.

    ``files`` holds the parsed rows, ``ratings`` holds the ratings from valid files, and ``names`` holds each
    profile name with its ``valid`` flag.
    """

    def __init__(self, files: DataFrame):
        self.files = stage(parse_profile_files(files))
        self.ratings = stage(extract_ratings(self.files))
        self.names = self.files.groupBy("profile").agg(bool_and("valid").alias("valid"))

    def quarantine(self, output_folder: str) -> None:
        """Write the name and body of each invalid file to the ``quarantine`` table in ``output_folder``."""
        save_table(
            get_invalid_files(self.files), join_path(output_folder, "quarantine")
        )


@dataclass(frozen=True)
class ProfileFolder:
    """Profile storage in the folder ``path``, which need not exist yet."""

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """Return ``file_name`` and ``body`` rows for all profiles, packed or standalone."""
        if not self._has_own_files():
            return self._packed().select(file_name(), "body")
        return self._with_packed(
            list_folder(self.spark, self.path).where(
                col("file_name").endswith(_FILE_SUFFIX)
            )
        )

    def ratings(self) -> DataFrame:
        """Return one row per profile and rated movie, skipping invalid files."""
        return extract_ratings(parse_profile_files(self.files()))

    def listing(self) -> DataFrame:
        """List profiles in file name order, with a rating count for each valid profile."""
        return profile_listing(parse_profile_files(self.files()))

    def load(self, output_folder: str) -> LoadedProfiles:
        """Load all profiles and write invalid files to the ``quarantine`` table in ``output_folder``."""
        profiles = LoadedProfiles(self.files())
        profiles.quarantine(output_folder)
        return profiles

    def load_named(self, profile_names: DataFrame) -> LoadedProfiles:
        """Load profiles by name without listing the folder or opening unrelated files. Names must be distinct."""
        requested_files = profile_names.select(file_name())
        return LoadedProfiles(
            self._with_packed(requested_files).join(
                requested_files, "file_name", "semi"
            )
        )

    def save(self, ratings: DataFrame, also: DataFrame | None = None) -> None:
        """Upsert the profiles in ``ratings``. Profiles named in ``also`` are saved even if they have no ratings.

        Existing standalone files are overwritten; profiles without one are packed.
        """
        rows = _add_empty_profiles(ratings, also)
        parts = serialize_profiles(rows)
        if self._has_own_files():
            parts = stage(parts.withColumn("file_name", file_name()))
            existing_files = stage(
                read_files(self.path, parts.select("file_name").distinct()).select(
                    "file_name"
                )
            )
            write_files(
                self.path,
                _merge_profile_parts(parts.join(existing_files, "file_name", "semi")),
            )
            parts = parts.join(existing_files, "file_name", "anti").drop("file_name")
        self._pack(parts, rows)

    def save_files(self, ratings: DataFrame, also: DataFrame | None = None) -> None:
        """Like ``save``, but write each profile to a standalone file. Invalid file names are skipped."""
        write_files(
            self.path,
            _merge_profile_parts(
                serialize_profiles(_add_empty_profiles(ratings, also))
            ),
        )

    def add_files(self, files: DataFrame) -> None:
        """Write ``file_name`` and ``body`` rows to the folder as is. Profiles with invalid file names are packed."""
        write_files(self.path, files)
        to_pack = parse_profile_files(
            files.where(~is_valid_file_name(col("file_name")))
        ).select("profile", "body")
        if not to_pack.isEmpty():
            self._pack(
                to_pack.withColumns({"part": lit(0), "n_parts": lit(1)}), to_pack
            )

    def export(self) -> DataFrame:
        """Return the file name and full JSON body of each packed profile."""
        return _merge_profile_parts(self._packed())

    @property
    def _versions(self) -> VersionedOutput:
        return VersionedOutput(self.spark, join_path(self.path, "_saved"))

    def _has_own_files(self) -> bool:
        return has_entry_with_suffix(self.spark, self.path, _FILE_SUFFIX)

    def _with_packed(self, file_names: DataFrame) -> DataFrame:
        """Union the named standalone files with the packed profiles they do not override."""
        standalone = read_files(self.path, file_names)
        if not self._versions.committed():
            return standalone
        standalone = stage(standalone)
        packed = self._packed().select(file_name(), "body")
        return standalone.unionByName(
            packed.join(standalone.select("file_name"), "file_name", "anti")
        )

    def _pack(self, parts: DataFrame, profile_names: DataFrame) -> None:
        if self._versions.committed():
            parts = parts.unionByName(
                self._packed().join(
                    profile_names.select("profile").distinct(), "profile", "anti"
                )
            )
        with self._versions.create() as path:
            parts.write.json(path)

    def _packed(self) -> DataFrame:
        if not self._versions.committed():
            return create_empty_table(self.spark, _PACKED_SCHEMA)
        return self.spark.read.schema(_PACKED_SCHEMA).json(self._versions.latest())


def file_name() -> Column:
    """Derive the ``file_name`` column from ``profile``."""
    return concat("profile", lit(_FILE_SUFFIX)).alias("file_name")


def _add_empty_profiles(ratings: DataFrame, also: DataFrame | None) -> DataFrame:
    rows = ratings.select("profile", "movie_id", "rating")
    return (
        rows
        if also is None
        else rows.unionByName(also.select("profile"), allowMissingColumns=True)
    )


def _merge_profile_parts(parts: DataFrame) -> DataFrame:
    entries_json = nullif(substring("body", 2, length("body") - 2), lit(""))
    body = concat(
        lit("{"), array_join(sort_array(collect_list(entries_json)), ","), lit("}")
    )
    return (
        parts.groupBy("profile")
        .agg(body.alias("body"))
        .select("profile", file_name(), "body")
    )
