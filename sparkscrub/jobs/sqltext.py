"""DuckDB text for the reference SQL of the jobs: the library's cleaning rules restated
in SQL, so each job can be checked against an independent statement of its result."""

from __future__ import annotations

TOKENS = "('null', 'none', 'n/a', 'na', 'nan', 'nans')"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
URL = r"https?://([-\w.]|%[0-9a-fA-F]{2})"

SALES_COLUMNS = [
    ("sale_id", "bigint"), ("borough", "string"), ("neighborhood", "string"), ("building_class_category", "string"),
    ("tax_class", "string"), ("block", "bigint"), ("lot", "bigint"), ("parcel_ref", "string"), ("address", "string"),
    ("apartment_number", "string"), ("zip_code", "string"), ("residential_units", "int"), ("commercial_units", "int"),
    ("total_units", "int"), ("land_square_feet", "string"), ("gross_square_feet", "string"), ("year_built", "int"),
    ("assessed_value", "decimal"), ("sale_price", "string"), ("sale_date", "string"), ("listing_url", "string"),
    ("record_type", "string"), ("easement", "string"), ("is_condo", "boolean"), ("tags", "array"), ("coords", "struct"),
    ("agent_notes", "string"), ("received_at", "timestamp"), ("source_file", "string"),
]
STOPS_COLUMNS = [
    ("stop_id", "bigint"), ("date_of_stop", "string"), ("time_of_stop", "string"), ("agency", "string"),
    ("sub_agency", "string"), ("description", "string"), ("location", "string"), ("latitude", "double"),
    ("longitude", "double"), ("accident", "string"), ("belts", "string"), ("personal_injury", "string"),
    ("property_damage", "string"), ("fatal", "string"), ("alcohol", "string"), ("state", "string"),
    ("vehicle_type", "string"), ("vehicle_year", "string"), ("make", "string"), ("model", "string"), ("color", "string"),
    ("violation_type", "string"), ("charge", "string"), ("article", "string"), ("contributed_to_accident", "boolean"),
    ("fine_amount", "string"), ("speed_recorded", "string"), ("officer_ref", "string"), ("driver_state", "string"),
    ("arrest_type", "string"), ("geolocation", "string"), ("received_at", "timestamp"),
]


def missing(c: str, kind: str) -> str:
    if kind == "string":
        return f"({c} IS NULL OR lower(trim({c})) IN {TOKENS})"
    if kind == "double":
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


def plain_number(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{NUMBER}') THEN CAST({c} AS DOUBLE) END)"


def clean_number(c: str) -> str:
    stripped = f"regexp_replace({c}, '[^a-zA-Z0-9.+-]', '', 'g')"
    return plain_number(stripped)


def observed(c: str, kind: str) -> str:
    return f"(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END)" if kind == "double" else f"CAST({c} AS DOUBLE)"


def squeeze(c: str) -> str:
    """Runs of three or more equal letters a-z cut to two (RE2 has no back-references)."""
    out = c
    for ch in "abcdefghijklmnopqrstuvwxyz":
        out = f"regexp_replace({out}, '{ch}{{3,}}', '{ch}{ch}', 'g')"
    return out


def normalized_text(c: str) -> str:
    return f"regexp_replace(trim(lower({c})), '[^a-z0-9]', ' ', 'g')"


def normalized_id(c: str) -> str:
    return f"regexp_replace(lower(CAST({c} AS VARCHAR)), '[^a-z0-9]', '', 'g')"


def union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def boxcox_sql(source: str, key: str, column: str, cast: str = "DOUBLE") -> tuple[str, str]:
    """CTEs choosing the Box-Cox power of ``column`` on the grid -2, -1.75, ..., 5 (shift
    first when the minimum is zero or below), and the expression of the transformed value."""
    ctes = f"""
base AS (SELECT {key}, CAST({column} AS {cast}) AS x FROM {source}),
mn AS (SELECT min(x) AS m FROM base WHERE x IS NOT NULL),
sh AS (SELECT CASE WHEN m <= 0 THEN abs(m) + 0.01 ELSE 0 END AS shift FROM mn),
ys AS (SELECT {key}, x, x + (SELECT shift FROM sh) AS y FROM base),
geo AS (SELECT exp(avg(ln(y))) AS g FROM ys WHERE y > 0),
grid AS (SELECT -2 + 0.25 * i AS lam FROM range(29) t(i)),
scores AS (
  SELECT lam, var_pop(CASE WHEN lam = 0 THEN g * ln(y) ELSE (power(y, lam) - 1) / (lam * power(g, lam - 1)) END) AS v
  FROM ys, geo, grid WHERE y > 0 GROUP BY lam),
best AS (SELECT lam FROM scores WHERE v IS NOT NULL AND NOT isnan(v) ORDER BY v, lam LIMIT 1)"""
    value = "round(CASE WHEN (SELECT lam FROM best) = 0 THEN ln(y) ELSE (power(y, (SELECT lam FROM best)) - 1) / (SELECT lam FROM best) END, 2)"
    return ctes, value
