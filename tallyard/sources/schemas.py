"""Schemas of the raw inputs. `row_no` is a row's unique position in the source data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()

ROW_NO = "row_no"

# Maps alternative header spellings to canonical column names.
HEADER_ALIASES = {"lat-lon": "lat_lon"}


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CANDIDATES = struct(
    row_no=LONG,
    student_id=LONG,
    city=TEXT,
    city_development_index=DOUBLE,
    gender=TEXT,
    relevant_experience=TEXT,
    enrolled_university=TEXT,
    education_level=TEXT,
    major_discipline=TEXT,
    experience=TEXT,
    company_size=TEXT,
    company_type=TEXT,
    last_new_job=TEXT,
    training_hours=LONG,
    job_change=DOUBLE,
)

HOME_FEED_USD = struct(
    row_no=LONG,
    property_type=TEXT,
    place_with_parent_names=TEXT,
    region=TEXT,
    lat_lon=TEXT,
    area_m2=DOUBLE,
    price_usd=TEXT,
)

HOME_FEED_BRL = struct(
    row_no=LONG,
    property_type=TEXT,
    state=TEXT,
    region=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    area_m2=DOUBLE,
    price_brl=DOUBLE,
)

LISTING_FILE = struct(
    operation=TEXT,
    property_type=TEXT,
    place_with_parent_names=TEXT,
    lat_lon=TEXT,
    price=DOUBLE,
    currency=TEXT,
    price_aprox_local_currency=DOUBLE,
    price_aprox_usd=DOUBLE,
    surface_total_in_m2=DOUBLE,
    surface_covered_in_m2=DOUBLE,
    price_per_m2=DOUBLE,
    floor_no=DOUBLE,
    rooms=DOUBLE,
    expenses=DOUBLE,
    properati_url=TEXT,
)

APARTMENT_LISTINGS = StructType([*struct(row_no=LONG, source_file=TEXT), *LISTING_FILE])

APARTMENT_SCORING = struct(
    row_no=LONG, surface_covered_in_m2=DOUBLE, lat=DOUBLE, lon=DOUBLE, borough=TEXT
)

SENSOR_METADATA = struct(site=LONG, measurement=TEXT)

SENSOR_READINGS = struct(
    reading_id=LONG,
    ts=TIME,
    sensor_id=LONG,
    metadata=SENSOR_METADATA,
    p2=DOUBLE,
    p1=DOUBLE,
    temperature=DOUBLE,
    humidity=DOUBLE,
)

SENSOR_EXPORT = struct(
    _id=TEXT, timestamp=TIME, sensor_id=LONG, metadata=SENSOR_METADATA, P2=DOUBLE
)

ID_MAP = struct(building_id=LONG, household_id=LONG, district_id=LONG)

BUILDING_FEATURES = struct(
    age_building=INT,
    plinth_area_sq_ft=DOUBLE,
    height_ft_pre_eq=DOUBLE,
    land_surface_condition=TEXT,
    foundation_type=TEXT,
    roof_type=TEXT,
    ground_floor_type=TEXT,
    plan_configuration=TEXT,
    superstructure=TEXT,
)

BUILDING_STRUCTURE = StructType(
    [
        *struct(building_id=LONG, count_floors_pre_eq=INT),
        *BUILDING_FEATURES,
        *struct(
            count_floors_post_eq=INT, height_ft_post_eq=DOUBLE, condition_post_eq=TEXT
        ),
    ]
)

BUILDING_DAMAGE = struct(building_id=LONG, damage_grade=TEXT)

BUILDING_SCORING = StructType([*struct(row_no=LONG, b_id=LONG), *BUILDING_FEATURES])

TEXT_LINES = struct(file_name=TEXT, line_no=LONG, line_text=TEXT)

# The input tables in a data directory, each stored as NAME.parquet.
INPUT_SCHEMAS = {
    "candidates": CANDIDATES,
    "home_feed_usd": HOME_FEED_USD,
    "home_feed_brl": HOME_FEED_BRL,
    "apartment_listings": APARTMENT_LISTINGS,
    "apartment_scoring": APARTMENT_SCORING,
    "listing_csv_lines": TEXT_LINES,
    "sensor_readings": SENSOR_READINGS,
    "sensor_json_lines": TEXT_LINES,
    "id_map": ID_MAP,
    "building_structure": BUILDING_STRUCTURE,
    "building_damage": BUILDING_DAMAGE,
    "building_scoring": BUILDING_SCORING,
}
