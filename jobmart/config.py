"""Constants that fix the warehouse's conventions."""

import datetime as _dt
from decimal import Decimal

# Tag stored in every `source` column and prefixed to natural ids before hashing.
SOURCE_TAG = "HH"

# valid_to_dttm of a version that is still current.
OPEN_END = _dt.datetime(9999, 12, 31, 0, 0, 0)

# Share of pay kept after income tax; applied unless a salary is stated net (flag 0).
NET_FACTOR = Decimal("0.87")

# Column length limits of the warehouse tables (characters, trailing spaces excepted).
LOCATION_NAME_MAX = 100
CURRENCY_NAME_MAX = 50
EMPLOYER_NAME_MAX = 100
EMPLOYER_URL_MAX = 150
VACANCY_NAME_MAX = 100
VACANCY_URL_MAX = 200

# Deepest level of the area tree that the location table keeps.
AREA_MAX_DEPTH = 3

# Text stored where the source sent a JSON null (compat mode keeps this quirk).
NULL_TEXT = "None"

# A stored version is closed this long after the start of the extract that superseded it.
CLOSE_DELAY = _dt.timedelta(minutes=1)

# Tables a warehouse is made of.
WAREHOUSE_TABLES = ("location", "currency", "employer", "vacancy")

COMPAT = "compat"
STRICT = "strict"
