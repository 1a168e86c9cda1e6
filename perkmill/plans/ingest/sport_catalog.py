"""Build the catalog of sports recognized by the benefits scheme."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.flags import all_not_null
from perkmill.sources.frames import literal_rows
from perkmill.sources.tables import Table

log = logging.getLogger(__name__)

# Fallbacks for when no sport is declared and when the questionnaire table is missing, respectively.
SPORTS_IF_UNANSWERED = ("Course à pied", "Vélo", "Marche", "Natation")
SPORTS_IF_ABSENT = ("Course à pied", "Vélo", "Marche")

_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def build_sport_catalog(spark: SparkSession, declared_sports: Table) -> DataFrame:
    """Count declarations per sport, falling back to the default sports if there are none.

    A missing source logs a warning and also falls back; any other read error is raised.
    """
    try:
        responses = declared_sports.read(spark).filter(all_not_null("declared_sport"))
    except AnalysisException as error:
        if error.getCondition() not in _NOT_FOUND_ERRORS:
            raise
        log.warning("%s does not exist; using the default sports", declared_sports)
        return _build_default_catalog(spark, SPORTS_IF_ABSENT)
    if responses.isEmpty():
        return _build_default_catalog(spark, SPORTS_IF_UNANSWERED)
    return responses.groupBy(F.col("declared_sport").alias("sport")).agg(
        F.count("*").alias("declarations"), F.lit(False).alias("is_default")
    )


def _build_default_catalog(spark: SparkSession, sports: Sequence[str]) -> DataFrame:
    rows = [(sport, 0, True) for sport in sports]
    return literal_rows(
        spark, rows, "sport string, declarations bigint, is_default boolean"
    )
