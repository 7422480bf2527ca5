"""Role-based masking of tables that contain PII. Each masked table has one row per input row and requested role."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.config import ADMIN, ANALYST, ROLE_GROUPS, ROLES
from ienami.functions import masks

# Non-admin roles see station distances rounded up to a multiple of this many metres (a five-minute walk).
STATION_DISTANCE_STEP_M = 400

_AXES = ("lat", "lng")
_MASKED_COORDINATE_COLUMNS = (
    "analyst_mask_lat",
    "analyst_mask_lng",
    "viewer_mask_lat",
    "viewer_mask_lng",
)


def resolve_role(
    user_groups: Iterable[str], role_groups: Mapping[str, str] = ROLE_GROUPS
) -> str:
    """Return the most privileged role granted by a user's account groups."""
    groups = set(user_groups)
    for role in ROLES:
        if role_groups[role] in groups:
            return role
    raise PermissionError(
        f"reading needs membership of one of {sorted(role_groups.values())}"
    )


def _explode_roles(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    return df.withColumn("role", F.explode(F.lit(list(roles))))


def masked_customers(customers: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Mask customer names and phone numbers by role."""
    role = F.col("role")
    return _explode_roles(customers, roles).select(
        role,
        "customer_id",
        masks.mask_name(role, F.col("customer_name")).alias("customer_name"),
        masks.mask_phone(role, F.col("phone")).alias("phone"),
    )


def masked_properties(properties: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Restrict address block numbers and raw coordinates to administrators."""
    role = F.col("role")
    return _explode_roles(properties, roles).select(
        role,
        "property_id",
        masks.mask_address(role, F.col("address")).alias("address"),
        *(
            masks.restrict_to_roles(role, [ADMIN], F.col(axis)).alias(axis)
            for axis in _AXES
        ),
    )


def masked_locations(
    coarse_positions: DataFrame, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Return coordinates at each role's precision: exact, hex cell centre, or one point per municipality."""
    return _mask_coordinates(coarse_positions, roles).select(
        "role", "property_id", "admin_code", *_AXES, *_MASKED_COORDINATE_COLUMNS
    )


def mask_geo_enriched(
    geo_enriched: DataFrame, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Mask coordinates as in `masked_locations`, and round up station distances, which could leak the location."""
    distance = F.col("station_distance_m")
    rounded_distance = (
        F.ceil(distance / STATION_DISTANCE_STEP_M) * STATION_DISTANCE_STEP_M
    ).cast("double")
    return _mask_coordinates(geo_enriched, roles).select(
        *(
            "role",
            "property_id",
            *_AXES,
            "zoning_name",
            "flood_depth_class",
            "landslide_hazard_grade",
            "hazard_type",
        ),
        *("admin_code", "station_id"),
        F.when(F.col("role") == ADMIN, distance)
        .otherwise(rounded_distance)
        .alias("station_distance_m"),
        *(
            "estimated_price",
            "gap_ratio",
            "null_reason",
            "mesh_population",
            *_MASKED_COORDINATE_COLUMNS,
        ),
    )


def _mask_coordinates(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    role, masked_columns = F.col("role"), {}
    for axis in _AXES:
        analyst_coord = F.col(f"analyst_mask_{axis}")
        viewer_coord = F.col(f"viewer_mask_{axis}")
        masked_columns[axis] = masks.select_coordinate_by_role(
            role, F.col(axis), analyst_coord, viewer_coord
        )
        masked_columns[f"analyst_mask_{axis}"] = masks.restrict_to_roles(
            role, [ADMIN, ANALYST], analyst_coord
        )
    return _explode_roles(df, roles).withColumns(masked_columns)
