"""DDL schemas for the raw tables."""

HR_VALUES = "gross_salary decimal(18,2), home_address string, commute_mode string, commute_km double"
EMPLOYEE = (
    f"employee_id bigint, {HR_VALUES}, site_id bigint, business_unit string, manager_id bigint, "
    "former_id bigint"
)
HR_CHANGE = f"change_id bigint, employee_id bigint, op string, changed_at timestamp, {HR_VALUES}"

ACTIVITY_VALUES = (
    "activity_date date, activity_type string, duration_min int, distance_km double, "
    "calories_kcal int, description string"
)
ACTIVITY = f"activity_id string, employee_id bigint, {ACTIVITY_VALUES}"
UPLOAD = f"{ACTIVITY}, uploaded_at timestamp"

CHANGE_ENVELOPE = "change_id bigint, activity_id string, employee_id bigint, op string, changed_at timestamp"
ACTIVITY_CHANGE = f"{CHANGE_ENVELOPE}, payload string"

_POSITION = "latitude double, longitude double"

TABLES = {
    "employees": EMPLOYEE,
    "activities": UPLOAD,
    "declared_sports": "employee_id bigint, declared_sport string",
    "hr_csv_records": "file_name string, record_no bigint, raw_record binary",
    "activity_csv_records": "file_name string, record_no bigint, raw_record string",
    "sport_csv_records": "file_name string, record_no bigint, raw_record binary",
    "hr_changes": HR_CHANGE,
    "activity_changes": ACTIVITY_CHANGE,
    "benefit_policies": (
        "policy_id bigint, policy_name string, as_of date, bonus_rate decimal(9,6), "
        "min_activities int, daily_cost decimal(18,2), budget decimal(18,2)"
    ),
    "sites": f"site_id bigint, site_name string, area string, {_POSITION}",
    "postcodes": f"postcode string, town string, {_POSITION}",
    "paths": (
        "path_id bigint, from_junction bigint, to_junction bigint, length_m int, "
        "foot_allowed boolean, wheels_allowed boolean, one_way boolean"
    ),
    "postcode_junctions": "postcode string, junction_id bigint",
    "site_junctions": "site_id bigint, junction_id bigint",
}
