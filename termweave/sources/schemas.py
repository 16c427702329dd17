"""Fixed schemas of the registry files and the dictionary tables.

The registry dump is positional (headerless CSV) and the feed's header is skipped, so the column
order below is part of the file format.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Registry dump columns in file order (57, all text).
DUMP_COLUMNS = [
    "term_id", "concept_id", "language_id", "language_code", "country_code", "language_name",
    "term_content", "term_originator_reference", "term_document_id", "term_url", "term_description",
    "term_organization_id", "term_organization_name", "term_is_deprecated",
    "concept_type_id", "concept_type_name", "concept_is_deprecated",
    "definition_id", "definition_content", "definition_under_development",
    "definition_originator_reference", "definition_document_id", "definition_url",
    "definition_description", "definition_organization_id", "definition_organization_name",
    "definition_is_deprecated", "definition_is_default",
    "label_id", "label_content", "label_originator_reference", "label_document_id", "label_url",
    "label_description", "label_organization_id", "label_organization_name", "label_is_deprecated",
    "abbreviation_id", "abbreviation_content", "abbreviation_originator_ref",
    "abbreviation_document_id", "abbreviation_url", "abbreviation_description",
    "abbreviation_organization_id", "abbreviation_organization_name", "abbreviation_is_deprecated",
    "plural_id", "plural_singular_term_item_id", "plural_content", "plural_originator_reference",
    "plural_document_id", "plural_url", "plural_description", "plural_organization_id",
    "plural_organization_name", "plural_is_deprecated", "nain",
]

# The first six dump columns are limited to this many characters.
DUMP_KEY_MAX_LEN = 100

# ID feed columns in file order (12, all text).
FEED_COLUMNS = [
    "ext_concept_id", "ext_term_id", "term_content", "ext_definition_id", "definition_content",
    "ext_abbreviation_id", "abbreviation_content", "ext_language_id", "language_name",
    "ext_organization_id", "organization_name", "organization_mail_address",
]

# Feed columns limited to 50 characters; content, name and mail columns are unlimited.
FEED_LIMITED_COLUMNS = [
    "ext_concept_id", "ext_term_id", "ext_definition_id", "ext_abbreviation_id",
    "ext_language_id", "language_name", "ext_organization_id",
]
FEED_MAX_LEN = 50

DUMP_SCHEMA = StructType([StructField(c, StringType()) for c in DUMP_COLUMNS])
FEED_SCHEMA = StructType([StructField(c, StringType()) for c in FEED_COLUMNS])

_AUDIT = [StructField("created_at", TimestampNTZType()), StructField("updated_at", TimestampNTZType())]

CONCEPTS_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("ext_id", StringType()),
        StructField("is_deprecated", BooleanType()),
        StructField("concept_type_id", LongType()),
        *_AUDIT,
    ]
)

ENTRIES_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("ext_id", StringType()),
        StructField("terminology_class", StringType(), False),
        StructField("content", StringType()),
        StructField("orginator_reference", StringType()),
        StructField("is_deprecated", BooleanType()),
        StructField("language_id", LongType()),
        StructField("organization_id", LongType()),
        StructField("term_id", LongType()),
        StructField("concept_id", LongType()),
        *_AUDIT,
    ]
)

LANGUAGES_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("ext_id", StringType()),
        StructField("country_code", StringType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("code", StringType()),
        *_AUDIT,
    ]
)

ORGANIZATIONS_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("ext_id", StringType()),
        StructField("name", StringType()),
        StructField("mail_address", StringType()),
        *_AUDIT,
    ]
)

CONCEPT_TYPES_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("ext_id", StringType()),
        StructField("name", StringType()),
        StructField("definition", StringType()),
        StructField("code", StringType()),
        *_AUDIT,
    ]
)

# Dump columns the sync reads; the other 31 are carried by the file but never used.
USED_DUMP_COLUMNS = [
    "term_id", "concept_id", "language_id", "language_code", "country_code", "language_name",
    "term_content", "term_originator_reference", "term_organization_id", "term_organization_name",
    "term_is_deprecated", "concept_type_id", "concept_type_name", "concept_is_deprecated",
    "definition_id", "definition_content", "definition_originator_reference",
    "definition_organization_id", "definition_organization_name", "definition_is_deprecated",
    "abbreviation_id", "abbreviation_content", "abbreviation_originator_ref",
    "abbreviation_organization_id", "abbreviation_organization_name", "abbreviation_is_deprecated",
]

TSV_TYPE = ArrayType(
    StructType([StructField("lexeme", StringType()), StructField("positions", ArrayType(IntegerType()))])
)

DICTIONARY_SCHEMAS = {
    "concepts": CONCEPTS_SCHEMA,
    "terminologicals": ENTRIES_SCHEMA,
    "languages": LANGUAGES_SCHEMA,
    "organizations": ORGANIZATIONS_SCHEMA,
    "concept_types": CONCEPT_TYPES_SCHEMA,
}

ENTRY_CLASSES = ("term", "definition", "abbreviation")
