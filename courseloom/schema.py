"""Catalog schema, input table schemas, and placeholders for missing values."""

UNKNOWN = "unknown"
UNTITLED = "Untitled course"
NO_DESCRIPTION = "No description"

# Most operators use flattened courses, where `source` is split into source_name and source_url.
COURSE_KEY = ["source_name", "access_link"]
COURSE_FIELDS = [
    "source_name",
    "source_url",
    "access_link",
    "title",
    "short_description",
    "keywords",
    "language",
    "level",
    "external_id",
    "last_updated",
]
COURSE_CONTENT_FIELDS = [name for name in COURSE_FIELDS if name not in COURSE_KEY]
REQUIRED_TEXT_FIELDS = [
    "title",
    "short_description",
    "language",
    "level",
    "source_name",
    "source_url",
    "access_link",
]
AUDIT_TIMESTAMP_FIELDS = ["created_at", "updated_at"]

CATALOG_SCHEMA = """
    course_id string, title string, short_description string, keywords array<string>,
    language string, level string, source struct<name: string, url: string>,
    access_link string, external_id string,
    last_updated timestamp, created_at timestamp, updated_at timestamp
"""

TABLE_SCHEMAS = {
    "courses": CATALOG_SCHEMA,
    "header_feed": """
        record_id bigint, delivery_id bigint, received_at timestamp,
        id string, title string, headline string, description string, course_url string,
        category string, subcategory string, topic string, language string, level string,
        last_update_date string, published_time string
    """,
    "header_files": "file_id bigint, file_name string, received_at timestamp, content string",
    "positional_feed": "line_id bigint, delivery_id bigint, received_at timestamp, line string",
    "sync_requests": "sync_id bigint, requested_at timestamp, feed_name string, delivery_id bigint",
    "course_submissions": "submission_id bigint, submitted_at timestamp, body string",
    "browse_requests": """
        request_id bigint, requested_at timestamp, q string, language string, level string,
        source_name string, category string, page string, page_limit string
    """,
    "course_requests": """
        request_id bigint, requested_at timestamp, route string, course_id string,
        list_limit string
    """,
    "stored_neighbours": "course_id string, similar_ids array<string>, scores array<double>",
    "allowed_labels": "label string, facet string",
    "stop_words": "word string",
    "word_stems": "word string, stem string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
