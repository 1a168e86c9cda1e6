"""CSV feed definitions that map normalized French headers to column names."""

from perkmill.functions.csv_syntax import COMMA_UTF8, SEMICOLON_LATIN1
from perkmill.functions.headers import ascii_name, unicode_name
from perkmill.policy import Policy
from perkmill.sources.csv_feeds import Feed, Field


def build_hr_feed(policy: Policy) -> Feed:
    """Build the HR feed for payroll. Files without a distance column use the policy's default."""
    return Feed(
        SEMICOLON_LATIN1,
        ascii_name,
        (
            Field("employee_id", ("id_salari_",), required=True),
            Field("gross_salary", ("salaire_brut",), required=True, numeric=True),
            Field("home_address", ("adresse_du_domicile",)),
            Field("commute_mode", ("moyen_de_d_placement",), required=True),
            Field(
                "commute_km",
                ("distance_domicile_travail_km",),
                numeric=True,
                default=str(policy.default_commute_km),
            ),
        ),
    )


ACTIVITY_FEED = Feed(
    COMMA_UTF8,
    ascii_name,
    (
        Field("activity_id", ("id_activit_",)),
        Field("employee_id", ("id_salari_",), required=True),
        Field("activity_date", ("date",)),
        Field("activity_type", ("type_d_activit_",), required=True),
        Field("duration_min", ("dur_e_min_",)),
        Field("distance_km", ("distance_km_",)),
        Field("calories_kcal", ("calories_kcal_",)),
        Field("description", ("description",)),
    ),
)

ROSTER_FEED = Feed(
    SEMICOLON_LATIN1,
    unicode_name,
    (
        Field("employee_id", ("id_salarié", "id_salarie"), required=True),
        Field("gross_salary", ("salaire_brut",), required=True),
    ),
    tolerant=True,
)

SPORT_FEED = Feed(
    SEMICOLON_LATIN1,
    unicode_name,
    (
        Field("employee_id", ("id_salarié",)),
        Field("declared_sport", ("pratique_dun_sport",), required=True),
    ),
    tolerant=True,
)

# Maps column names to CSV headers for the activity export, in output order.
ACTIVITY_HEADERS = {
    "activity_id": "ID activité",
    "employee_id": "ID salarié",
    "activity_date": "Date",
    "activity_type": "Type d'activité",
    "duration_min": "Durée (min)",
    "distance_km": "Distance (km)",
    "calories_kcal": "Calories (kcal)",
    "description": "Description",
}
