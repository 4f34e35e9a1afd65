"""DuckDB reference queries for ``wearily.plans.files``, over views named after the tables."""

from wearily.plans.messages_sql import WITH_FILES

FILE_BODIES = "SELECT file_name, body FROM message_files"

FILE_REPLY_ELEMENTS = f"""{WITH_FILES}
SELECT message_id AS file_name, * EXCLUDE (message_id) FROM reply_elements"""

FILE_RESULTS = f"""{WITH_FILES}
SELECT message_id AS file_name, * EXCLUDE (message_id, received_at) FROM neural"""
