"""Table schemas and constants for bibliography data."""

ARTICLE = "article"
INPROCEEDINGS = "inproceedings"
KINDS = (ARTICLE, INPROCEEDINGS)

# All record types in a dump. Only papers are loaded.
RECORD_KINDS = (*KINDS, "proceedings", "book", "incollection", "phdthesis", "www")

# The table name and venue column for each kind of paper.
TABLE_BY_KIND = {ARTICLE: "articles", INPROCEEDINGS: "inproceedings"}
VENUE_COLUMN_BY_KIND = {ARTICLE: "journal", INPROCEEDINGS: "booktitle"}

PAPER_KEY = ["kind", "pub_key"]
PAPER_FIELDS = ["title", "authors", "venue", "year"]

UNKNOWN = "UNKNOWN"

# The table where jobs write invalid input rows.
QUARANTINE_TABLE = "quarantine"

# Placeholder for a rolled-up dimension in the subtotal rows of a cube.
ALL = "ALL"

# The default research areas and the conferences that define them.
AREA_VENUES = {
    "Database": ("SIGMOD Conference", "VLDB", "ICDE", "PODS"),
    "Theory": ("STOC", "FOCS", "SODA", "ICALP"),
    "Systems": ("SIGCOMM", "ISCA", "HPCA", "PLDI"),
    "ML-AI": ("ICML", "NIPS", "AAAI", "IJCAI"),
}

TABLE_SCHEMAS = {
    "articles": "pub_key string, title string, authors array<string>, journal string, year string",
    "inproceedings": (
        "pub_key string, title string, authors array<string>, booktitle string, year string"
    ),
    "venue_areas": "venue string, area string",
    "revised_areas": "venue string, area string",
    "dump_blocks": "file_id bigint, byte_offset bigint, payload binary",
    "dump_records": "record_no bigint, record_xml string",
    "paper_exports": "line_id bigint, kind string, doc_json string",
    "author_lists": "pub_key string, authors_text string",
    "paper_changes": (
        "change_id bigint, kind string, pub_key string, change_type string, title string, "
        "authors array<string>, venue string, year string, "
        "changed_at timestamp, received_at timestamp"
    ),
    "area_updates": "update_id bigint, pub_key string, area string, updated_at timestamp",
}

LABELLED_INPROCEEDINGS_SCHEMA = TABLE_SCHEMAS["inproceedings"] + ", area string"
