"""Expected data formats, defined independently of the library so that tests catch errors in its definitions."""

# Column name, CSV header and JSON path within a listings element for each of the 27 output fields.
RESULT_FIELDS = (
    ("source", "Fuente", None),
    (
        "room_and_property_type",
        "TIPO DE HAB Y PROPIEDAD",
        "listing.room_and_property_type",
    ),
    (
        "room_type_category",
        "CATEGORIA DEL TIPO DE HABITACIÓN",
        "listing.room_type_category",
    ),
    ("room_type", "TIPO DE HABITACIÓN", "listing.room_type"),
    ("space_type", "TIPO DE ESPACIO", "listing.space_type"),
    ("person_capacity", "CAPACIDAD", "listing.person_capacity"),
    ("guest_label", "HUÉSPEDES", "listing.guest_label"),
    (
        "preview_amenities",
        "PREVISUALIZACION DE CARACTERISTICAS",
        "listing.preview_amenities",
    ),
    ("bedrooms", "HABITACIONES", "listing.bedrooms"),
    ("beds", "CAMAS", "listing.beds"),
    ("bathrooms", "BAÑOS", "listing.bathrooms"),
    ("bathroom_label", "BAÑOS COMPARTIDOS", "listing.bathroom_label"),
    ("rate_type", "TIPO DE TARIFA", "pricing_quote.rate_type"),
    ("price", "TARIFA", "pricing_quote.rate.amount"),
    (
        "price_with_fee",
        "TARIFA CON SERVICIO",
        "pricing_quote.rate_with_service_fee.amount",
    ),
    (
        "weekly_factor",
        "FACTOR DE DESCUENTO SEMANAL",
        "pricing_quote.weekly_price_factor",
    ),
    (
        "monthly_factor",
        "FACTOR DE DESCUENTO MENSUAL",
        "pricing_quote.monthly_price_factor",
    ),
    ("lat", "LATITUD", "listing.lat"),
    ("lng", "LONGITUD", "listing.lng"),
    ("neighborhood", "BARRIO", "listing.localized_neighborhood"),
    ("city", "CIUDAD", "listing.localized_city"),
    ("public_address", "DIRECCION PÚBLICA", "listing.public_address"),
    ("owner_name", "NOMBRE DEL DUEÑO", "listing.user.first_name"),
    ("owner_id", "ID DEL DUEÑO", "listing.user.id"),
    ("owner_pic", "URL DE FOTO DEL DUEÑO", "listing.host_thumbnail_url"),
    ("id", "ID", "listing.id"),
    ("url", "URL", None),
)
COLUMNS, HEADINGS, _ = zip(*RESULT_FIELDS)
NUMERIC_COLUMNS = "person_capacity bedrooms beds bathrooms price price_with_fee weekly_factor monthly_factor lat lng".split()
LIVE_COLUMNS = "id city neighborhood room_type_category bedrooms beds lat lng rate_type price price_with_fee".split()

# Key patterns for each JSON object, in order of precedence. A leading tilde denotes a substring match.
LISTING_KEYS = (
    "~bathrooms ~bathroom_label ~bedrooms ~beds id ~lat ~lng ~localized_city ~localized_neighborhood ~public_address "
    "~guest_label ~person_capacity ~preview_amenities ~room_and_property_type ~room_type_category ~room_type "
    "~space_type ~host_thumbnail_url"
).split()
OWNER_KEYS = "~first_name id".split()
QUOTE_KEYS = "~rate_type ~weekly_price_factor ~monthly_price_factor rate ~rate_with_service_fee".split()
