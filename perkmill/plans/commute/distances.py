"""Validate declared commutes against the home-to-work distance."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions import rules
from perkmill.functions.flags import all_of, all_not_null
from perkmill.functions.geo import great_circle_km, position, postcode_of
from perkmill.operators.joins import join_lookup
from perkmill.operators.routing import find_shortest_paths
from perkmill.policy import Policy
from perkmill.sources.scratch import materialize

# The mode group routed over footpaths. All other groups use cycle routes.
ON_FOOT = "foot"


class RouteMap(NamedTuple):
    """A network of footpaths and cycle routes.

    Attributes:
        paths: Edges with `from_junction`, `to_junction`, `length_m`, `foot_allowed`,
            `wheels_allowed` and `one_way` (wheeled modes only). Null flags are treated as false.
        homes: One `junction_id` per `postcode`.
        gates: One `junction_id` per `site_id`.
    """

    paths: DataFrame
    homes: DataFrame
    gates: DataFrame


def check_straight_line_distances(
    employees: DataFrame, postcodes: DataFrame, sites: DataFrame, policy: Policy
) -> DataFrame:
    """Compare each active commute with the great-circle distance from its postcode to its site."""
    home_coords = postcodes.select("postcode", position().alias("home"))
    site_coords = sites.select("site_id", position().alias("work"))
    geocoded = join_lookup(
        join_lookup(_get_active_commutes(employees, policy), home_coords, "postcode"),
        site_coords,
        "site_id",
    )
    straight_km = F.col("straight_km")
    return geocoded.withColumn(
        "straight_km", great_circle_km(F.col("home"), F.col("work"))
    ).select(
        "employee_id",
        "commute_km",
        "cap_km",
        "postcode",
        "straight_km",
        F.when(straight_km.isNull(), "unlocated")
        .otherwise(_distance_verdict(straight_km))
        .alias("verdict"),
    )


def check_route_distances(
    employees: DataFrame, route_map: RouteMap, policy: Policy
) -> DataFrame:
    """Compare each active commute's distance cap with the shortest route allowed for its mode.

    The verdict is `unlocated` (the home postcode or site has no junction), `no_route`, `over_cap`
    or `within_cap`. The search runs on the reversed graph from each site rather than per employee.
    """
    home_junctions = route_map.homes.select(
        "postcode", F.col("junction_id").alias("node")
    )
    site_junctions = route_map.gates.select(
        "site_id", F.col("junction_id").alias("origin")
    )
    with_junctions = join_lookup(
        join_lookup(
            _get_active_commutes(employees, policy), home_junctions, "postcode"
        ),
        site_junctions,
        "site_id",
    )
    claim_columns = ["employee_id", "site_id", "commute_km", "cap_km", "postcode"]
    route_keys = ["network", "origin", "node"]
    is_on_foot = F.col("mode_group") == ON_FOOT
    claims = materialize(
        with_junctions.withColumn("network", is_on_foot).select(
            *claim_columns, *route_keys
        )
    )
    routes = find_shortest_paths(
        claims.filter(all_not_null(*route_keys)), _build_reversed_edges(route_map.paths)
    )
    route_m = F.col("length")
    verdict = (
        F.when(~all_not_null(*route_keys), "unlocated")
        .when(route_m.isNull(), "no_route")
        .when(route_m > 1_000 * F.col("cap_km"), "over_cap")
        .otherwise("within_cap")
    )
    claims_with_routes = join_lookup(claims, routes, route_keys)
    return claims_with_routes.select(
        *claim_columns, route_m.alias("route_m"), verdict.alias("verdict")
    )


def _build_reversed_edges(paths: DataFrame) -> DataFrame:
    """Build a reversed edge for each allowed path direction. `network` is true for walking."""

    def build_edge(
        is_on_foot: bool, is_allowed: Column, start_col: str, end_col: str
    ) -> Column:
        fields = {
            "network": F.lit(is_on_foot),
            "node": F.col(end_col),
            "neighbour": F.col(start_col),
        }
        return F.when(
            is_allowed, F.struct(*(value.alias(name) for name, value in fields.items()))
        )

    endpoints = "from_junction", "to_junction"
    foot_allowed = F.col("foot_allowed")
    wheels_allowed = F.col("wheels_allowed")
    edges = F.array(
        build_edge(True, foot_allowed, *endpoints),
        build_edge(True, foot_allowed, *endpoints[::-1]),
        build_edge(False, wheels_allowed, *endpoints),
        build_edge(False, wheels_allowed & ~all_of(F.col("one_way")), *endpoints[::-1]),
    )
    return paths.select(
        F.inline(F.array_compact(edges)), F.col("length_m").alias("length")
    )


def _get_active_commutes(employees: DataFrame, policy: Policy) -> DataFrame:
    commute_columns = {
        "cap_km": rules.cap_km(policy.caps),
        "mode_group": rules.mode_group(policy.caps),
        "postcode": postcode_of(F.col("home_address")),
    }
    return employees.withColumns(commute_columns).filter(all_not_null("cap_km"))


def _distance_verdict(measured_km: Column) -> Column:
    return (
        F.when(measured_km > F.col("cap_km"), "over_cap")
        .when(F.col("commute_km") < measured_km, "understated")
        .otherwise("plausible")
    )
