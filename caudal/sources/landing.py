"""Which landing files need processing, from the listing and the manifest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class EmptyListingError(ValueError):
    """Raised when the landing listing holds no file at all."""


def changed_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed files that are new or modified since their last processing.

    A file is up to date when some manifest row of its path has an output
    time at or after the file's modification time. The manifest is reduced
    to one row per path (partial aggregation) before the join.
    """
    last = manifest.groupBy("path").agg(F.max("output_modified_at").alias("_last_output"))
    j = listing.select("path", "modification_time").join(last, "path", "left")
    reason = (
        F.when(F.col("_last_output").isNull(), F.lit("new"))
        .when(F.col("_last_output") < F.col("modification_time"), F.lit("modified"))
    )
    return j.select("path", reason.alias("reason"))


def select_changed_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """New or modified files (path, reason); logs selected and skipped counts.

    Fails on an empty listing: a load that finds no files at all points to a
    wrong landing folder rather than to nothing to do.
    """
    flagged = changed_files(listing, manifest)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("listed"), F.count("reason").alias("selected")
    ).first()
    if counts["listed"] == 0:
        raise EmptyListingError("the landing listing is empty")
    log.info("landing files: %d selected, %d up to date", counts["selected"], counts["listed"] - counts["selected"])
    return flagged.filter(F.col("reason").isNotNull())
