"""Fixed vocabularies and rules of the consolidation.

These values must match the national exports exactly (case, accents and
apostrophes included), so they are kept here as plain text, in one place.
"""

# Ranks kept in the species list: family, genus, species and below.
PUBLISHED_RANKS = ["FM", "GN", "ES", "SSES", "VAR", "SVAR", "FO"]

# Presence codes in metropolitan France that make a taxon publishable.
METROPOLITAN_PRESENCE = ["B", "C", "D", "E", "I", "J", "M", "P", "Q", "S"]

# Territory names of national statuses.
NATIONAL_TERRITORIES = ["France", "France métropolitaine"]

# Status types, as written in the register's LB_TYPE_STATUT.
NATIONAL_RED_LIST = "Liste rouge nationale"
HABITATS_DIRECTIVE = "Directive Habitat"
BIRDS_DIRECTIVE = "Directive Oiseaux"
NATIONAL_PROTECTION = "Protection nationale"
REGIONAL_RED_LIST = "Liste rouge régionale"
REGIONAL_PROTECTION = "Protection régionale"
DEPARTMENTAL_PROTECTION = "Protection départementale"
DETERMINANT = "ZNIEFF Déterminantes"

NATIONAL_TYPES = [NATIONAL_RED_LIST, HABITATS_DIRECTIVE, BIRDS_DIRECTIVE, NATIONAL_PROTECTION]
REGIONAL_TYPES = [REGIONAL_RED_LIST, REGIONAL_PROTECTION, DEPARTMENTAL_PROTECTION, DETERMINANT]

# Status types whose legal texts are published.
LEGAL_TEXT_TYPES = [
    NATIONAL_PROTECTION,
    REGIONAL_PROTECTION,
    DEPARTMENTAL_PROTECTION,
    BIRDS_DIRECTIVE,
    HABITATS_DIRECTIVE,
]

BIRD_CLASS = "Aves"
POPULATION_RANK = "POP"
FLORA_GROUP = "Flore"
YES = "Oui"

# Regional bird lists that replace the register's regional red list.
PACA_REGION = "Provence-Alpes-Côte-d'Azur"
AURA_REGION = "Auvergne-Rhône-Alpes"
SOURCE_PACA = "lrr_paca"
SOURCE_AURA = "lrr_aura"
SOURCE_REGISTER = "bdc"

# Editions of the published dataset: name and kingdom (None keeps every kingdom).
EDITIONS = [
    ("full", None),
    ("fauna", "Animalia"),
    ("flora", "Plantae"),
    ("fungi", "Fungi"),
]

# White space removed at both ends of text values on input.
TRIM_CHARS = " \t\n\r\x0b\x0c"

# White space that counts as padding in data-quality reports.
PADDING_CHARS = " \t\n\r\u00a0"

# Collation used for group and region labels (French dictionary order).
LABEL_COLLATION = "fr"

# Rows per ordinal bucket in two-level ordered aggregations: a group's rows are
# first concatenated per bucket in parallel, then the bucket results are joined.
ORDERED_BUCKET_ROWS = 1 << 16
