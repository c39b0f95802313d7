"""Detect misspelled station folders before they are ingested as new stations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationwx.config import STATION
from stationwx.operators.columns import derive, summarize
from stationwx.operators.lookup import join_lookup
from stationwx.sources.exports import station_from_path
from stationwx.sources.workspace import materialize


def find_misspelled_station_folders(
    files: DataFrame, stations: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find export folders that match no registered station, and suggest the closest match.

    Two names within edit distance k become equal after at most k deletions from each. Names are
    therefore joined on their deletion variants, and only the resulting candidate pairs are scored.
    This finds every match without a cross join against the station registry.
    """
    exports = station_from_path(files.select("file_path")).where(
        "contains(file_path, '/')"
    )
    folders = summarize(exports, [STATION], {"file_count": "count(1)"})
    unmatched = folders.join(stations, STATION, "left_anti")
    unmatched = materialize(derive(unmatched, {"typed": _normalize_name(STATION)}))
    registered = summarize(
        derive(stations, {"meant": _normalize_name(STATION)}),
        ["meant"],
        {"first": f"min(struct(station_id, {STATION}))"},
    )
    folder_variants = _generate_deletion_variants(
        unmatched.select("typed"), "typed", max_distance
    )
    variant_lookup = materialize(
        summarize(folder_variants, ["variant"], {"typed": "collect_set(typed)"})
    )
    matches = join_lookup(
        _generate_deletion_variants(registered, "meant", max_distance),
        variant_lookup,
        ["variant"],
        "inner",
    )
    candidates = derive(matches, {"typed": "explode(typed)"})
    scored = derive(
        candidates, {"distance": f"levenshtein(typed, meant, {max_distance})"}
    )
    best_matches = summarize(
        scored.where("distance >= 0"),
        ["typed"],
        {"best": "min(struct(distance, first))"},
    )
    return unmatched.join(best_matches, "typed", "left").selectExpr(
        f"{STATION} AS folder",
        "file_count",
        f"best.first.{STATION} AS suggestion",
        "best.distance AS distance",
    )


def _normalize_name(name_column: str) -> str:
    return f"translate(lower({name_column}), ' _', '')"


def _generate_deletion_variants(
    df: DataFrame, name_column: str, max_deletions: int
) -> DataFrame:
    """Explode each name into hashed variants with up to ``max_deletions`` characters deleted."""
    # Deleting from left to right generates each set of positions once. The position just past the
    # end is a no-op.
    rows = derive(df, {"variant": name_column, "_at": "1"})
    for _ in range(max_deletions):
        rows = derive(rows, {"_at": "explode(sequence(_at, length(variant) + 1))"})
        rows = derive(
            rows,
            {"variant": "concat(left(variant, _at - 1), substr(variant, _at + 1))"},
        )
    return derive(rows, {"variant": "xxhash64(variant)"}).drop("_at")
