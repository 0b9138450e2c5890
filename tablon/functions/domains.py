"""Allowed values for the categorical fields of property adverts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

# Transaction types and property types.
OPERATIONS = ("BUY", "RENT")
UNIT_TYPES = (
    "FLAT",
    "HOUSE",
    "LAND",
    "PREMISES",
    "STORAGE",
    "GARAGE",
    "NAVE",
    "BUSINESS",
    "OFFICE",
    "BUILDING",
)
HOME_TYPES = ("FLAT", "HOUSE")

# Required top-level keys of an advert document.
ADVERT_KEYS = (
    "id",
    "promotionId",
    "typeId",
    "subtypeId",
    "isNew",
    "features",
    "transactions",
    "address",
    "date",
    "description",
    "detail",
    "advertiser",
)

# Canonical Spanish street types, mapped to the lowercase spellings that advertisers use.
STREET_TYPES = {
    "CALLE": ("c/", "c", "c.", "calle"),
    "AVENIDA": ("av", "av.", "av/", "avda", "avda.", "avenida"),
    "PASEO": ("paseo", "pso", "pso."),
    "PLAZA": ("plaza", "pza", "pza."),
    "VÍA": ("vía", "via"),
    "CALLEJÓN": ("callejon", "callejón"),
    "CAMINO": ("camino",),
    "CARRETERA": ("carretera", "ctra", "ctra."),
    "PASAJE": ("pasaje",),
}


def parse_street_type(token: Column) -> Column:
    """Map a lowercase token to its canonical street type, or null if it is not recognized."""
    return coalesce(
        *[
            when(token.isin(*spellings), name)
            for name, spellings in STREET_TYPES.items()
        ]
    )
