"""The 27 fields of a holiday listing: their names, CSV headers, types and JSON paths in a response."""

from collections.abc import Sequence
from typing import NamedTuple

SOURCE_NAME = "PORTAL"
LISTING_URL_PREFIX = "https://portal.example/rooms/"


class ListingField(NamedTuple):
    """A field definition. ``path`` is its JSON path within a listings element, or ``None`` for a derived field."""

    name: str
    heading: str
    data_type: str
    path: str | None


# Listed in result file column order.
FIELDS = (
    ListingField("source", "Fuente", "string", None),
    ListingField(
        "room_and_property_type",
        "TIPO DE HAB Y PROPIEDAD",
        "string",
        "listing.room_and_property_type",
    ),
    ListingField(
        "room_type_category",
        "CATEGORIA DEL TIPO DE HABITACIÓN",
        "string",
        "listing.room_type_category",
    ),
    ListingField("room_type", "TIPO DE HABITACIÓN", "string", "listing.room_type"),
    ListingField("space_type", "TIPO DE ESPACIO", "string", "listing.space_type"),
    ListingField("person_capacity", "CAPACIDAD", "int", "listing.person_capacity"),
    ListingField("guest_label", "HUÉSPEDES", "string", "listing.guest_label"),
    ListingField(
        "preview_amenities",
        "PREVISUALIZACION DE CARACTERISTICAS",
        "string",
        "listing.preview_amenities",
    ),
    ListingField("bedrooms", "HABITACIONES", "double", "listing.bedrooms"),
    ListingField("beds", "CAMAS", "double", "listing.beds"),
    ListingField("bathrooms", "BAÑOS", "double", "listing.bathrooms"),
    ListingField(
        "bathroom_label", "BAÑOS COMPARTIDOS", "string", "listing.bathroom_label"
    ),
    ListingField("rate_type", "TIPO DE TARIFA", "string", "pricing_quote.rate_type"),
    ListingField("price", "TARIFA", "double", "pricing_quote.rate.amount"),
    ListingField(
        "price_with_fee",
        "TARIFA CON SERVICIO",
        "double",
        "pricing_quote.rate_with_service_fee.amount",
    ),
    ListingField(
        "weekly_factor",
        "FACTOR DE DESCUENTO SEMANAL",
        "double",
        "pricing_quote.weekly_price_factor",
    ),
    ListingField(
        "monthly_factor",
        "FACTOR DE DESCUENTO MENSUAL",
        "double",
        "pricing_quote.monthly_price_factor",
    ),
    ListingField("lat", "LATITUD", "double", "listing.lat"),
    ListingField("lng", "LONGITUD", "double", "listing.lng"),
    ListingField("neighborhood", "BARRIO", "string", "listing.localized_neighborhood"),
    ListingField("city", "CIUDAD", "string", "listing.localized_city"),
    ListingField(
        "public_address", "DIRECCION PÚBLICA", "string", "listing.public_address"
    ),
    ListingField("owner_name", "NOMBRE DEL DUEÑO", "string", "listing.user.first_name"),
    ListingField("owner_id", "ID DEL DUEÑO", "string", "listing.user.id"),
    ListingField(
        "owner_pic", "URL DE FOTO DEL DUEÑO", "string", "listing.host_thumbnail_url"
    ),
    ListingField("id", "ID", "string", "listing.id"),
    ListingField("url", "URL", "string", None),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)
HEADINGS = tuple(field.heading for field in FIELDS)

# These fields use a decimal comma in result files.
COORDINATES = ("lat", "lng")


def get_fields_by_name(names: Sequence[str]) -> list[ListingField]:
    """Return the field definitions for ``names``, in the order given."""
    fields_by_name = {field.name: field for field in FIELDS}
    return [fields_by_name[name] for name in names]
