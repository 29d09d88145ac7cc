"""Schemas of the raw payloads and of the warehouse tables."""

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- raw payloads -------------------------------------------------------------------

AREA_L4 = _struct(("id", _S), ("parent_id", _S), ("name", _S))
AREA_L3 = _struct(("id", _S), ("parent_id", _S), ("name", _S), ("areas", T.ArrayType(AREA_L4)))
AREA_L2 = _struct(("id", _S), ("parent_id", _S), ("name", _S), ("areas", T.ArrayType(AREA_L3)))
AREA_TREE = _struct(("id", _S), ("parent_id", _S), ("name", _S), ("areas", T.ArrayType(AREA_L2)))

CURRENCY_ENTRY = _struct(("code", _S), ("name", _S), ("rate", _S))
CURRENCY_SNAPSHOTS = _struct(("fetched_at", _TS), ("currency", T.ArrayType(CURRENCY_ENTRY)))

EMPLOYER_DOCS = _struct(
    ("fetched_at", _TS), ("id", _S), ("name", _S), ("site_url", _S), ("area", _struct(("id", _S)))
)

SALARY = _struct(("from", _S), ("to", _S), ("currency", _S), ("gross", T.BooleanType()))
VACANCY_FEED = _struct(
    ("load_ts", _TS),
    ("search_text", _S),
    ("page", T.IntegerType()),
    ("position", T.IntegerType()),
    ("id", _S),
    ("name", _S),
    ("alternate_url", _S),
    ("salary", SALARY),
    ("employer", _struct(("id", _S), ("name", _S))),
    ("area", _struct(("id", _S), ("name", _S))),
    ("published_at", _TS),
    ("snippet", _struct(("requirement", _S), ("responsibility", _S))),
    ("ingested_at", _TS),
)

API_RESPONSES = _struct(
    ("response_id", T.LongType()),
    ("fetched_at", _TS),
    ("endpoint", _S),
    ("params", _S),
    ("status", T.IntegerType()),
    ("body", _S),
)

# --- warehouse tables ---------------------------------------------------------------

LOCATION = _struct(
    ("processed_dttm", _TS),
    ("processed_dt", T.DateType()),
    ("source", _S),
    ("location_lvl", _S),
    ("location_id", _S),
    ("location_rk", _S),
    ("location_name", _S),
    ("parent_location_id", _S),
    ("parent_location_rk", _S),
)

CURRENCY = _struct(
    ("processed_dttm", _TS),
    ("processed_dt", T.DateType()),
    ("source", _S),
    ("currency_id", _S),
    ("currency_rk", _S),
    ("currency_name", _S),
    ("currency_rub_rate", T.DecimalType(5, 2)),
)

EMPLOYER = _struct(
    ("processed_dttm", _TS),
    ("processed_dt", T.DateType()),
    ("source", _S),
    ("employer_id", _S),
    ("employer_rk", _S),
    ("employer_name", _S),
    ("employer_url", _S),
    ("location_rk", _S),
)

VACANCY = _struct(
    ("processed_dt", T.DateType()),
    ("valid_from_dttm", _TS),
    ("valid_to_dttm", _TS),
    ("source", _S),
    ("vacancy_id", _S),
    ("vacancy_rk", _S),
    ("vacancy_name", _S),
    ("vacancy_url", _S),
    ("vacancy_sal_from", T.IntegerType()),
    ("vacancy_sal_to", T.IntegerType()),
    ("employer_rk", _S),
    ("currency_rk", _S),
    ("location_rk", _S),
    ("vacancy_sal_gross_flg", T.IntegerType()),
)

LOCATION_COLUMNS = LOCATION.fieldNames()
CURRENCY_COLUMNS = CURRENCY.fieldNames()
EMPLOYER_COLUMNS = EMPLOYER.fieldNames()
VACANCY_COLUMNS = VACANCY.fieldNames()

WAREHOUSE_SCHEMAS = {
    "location": LOCATION,
    "currency": CURRENCY,
    "employer": EMPLOYER,
    "vacancy": VACANCY,
}

# Columns whose change makes a new vacancy version.  The compat rule leaves the
# employer out, so a move to another employer alone is not recorded.
TRACKED_COMPAT = [
    "vacancy_id",
    "vacancy_rk",
    "vacancy_name",
    "vacancy_url",
    "vacancy_sal_from",
    "vacancy_sal_to",
    "currency_rk",
    "location_rk",
    "vacancy_sal_gross_flg",
]
TRACKED_STRICT = TRACKED_COMPAT + ["employer_rk"]
