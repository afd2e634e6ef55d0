"""State postal codes used in reports, with their names and sales regions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, str_to_map

OTHER_REGION = "Other"

# State names by region and postal code. Unlike in the census, Delaware and Maryland are Northeast.
STATES_BY_REGION = {
    "Northeast": {
        "CT": "Connecticut",
        "DE": "Delaware",
        "ME": "Maine",
        "MD": "Maryland",
        "MA": "Massachusetts",
        "NH": "New Hampshire",
        "NJ": "New Jersey",
        "NY": "New York",
        "PA": "Pennsylvania",
        "RI": "Rhode Island",
        "VT": "Vermont",
    },
    "South": {
        "AL": "Alabama",
        "AR": "Arkansas",
        "DC": "District of Columbia",
        "FL": "Florida",
        "GA": "Georgia",
        "KY": "Kentucky",
        "LA": "Louisiana",
        "MS": "Mississippi",
        "NC": "North Carolina",
        "OK": "Oklahoma",
        "PR": "Puerto Rico",
        "SC": "South Carolina",
        "TN": "Tennessee",
        "TX": "Texas",
        "VA": "Virginia",
        "WV": "West Virginia",
    },
    "Midwest": {
        "IL": "Illinois",
        "IN": "Indiana",
        "IA": "Iowa",
        "KS": "Kansas",
        "MI": "Michigan",
        "MN": "Minnesota",
        "MO": "Missouri",
        "NE": "Nebraska",
        "ND": "North Dakota",
        "OH": "Ohio",
        "SD": "South Dakota",
        "WI": "Wisconsin",
    },
    "West": {
        "AK": "Alaska",
        "AZ": "Arizona",
        "CA": "California",
        "CO": "Colorado",
        "HI": "Hawaii",
        "ID": "Idaho",
        "MT": "Montana",
        "NV": "Nevada",
        "NM": "New Mexico",
        "OR": "Oregon",
        "UT": "Utah",
        "WA": "Washington",
        "WY": "Wyoming",
    },
    OTHER_REGION: {
        "AA": "Armed Forces Americas",
        "AE": "Armed Forces Europe",
        "AP": "Armed Forces Pacific",
    },
}
STATE_NAMES = {
    code: name for states in STATES_BY_REGION.values() for code, name in states.items()
}
STATE_REGIONS = {
    code: region for region, states in STATES_BY_REGION.items() for code in states
}


def _look_up(mapping: Mapping[str, str], code: str) -> Column:
    entries = ",".join(f"{key}:{value}" for key, value in mapping.items())
    return str_to_map(lit(entries))[col(code)]


def state_name(code: str) -> Column:
    """Return the full state name, falling back to the code itself if it is unknown."""
    return coalesce(_look_up(STATE_NAMES, code), code)


def state_region(code: str) -> Column:
    """Return the state's region, or Other if the code is unknown or null."""
    return coalesce(_look_up(STATE_REGIONS, code), lit(OTHER_REGION))
