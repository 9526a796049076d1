"""Mapping between WARC records and DataFrame columns."""

from functools import cache

from pyarrow import fs

DEFAULT_SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, content_type string, "
    "content_length long, payload_digest string, refers_to string, headers map<string,string>, "
    "http_headers binary, payload binary, file string, offset long"
)

# These columns form the content block. http_headers is null unless the block is an HTTP message.
BLOCK_COLUMNS = ("http_headers", "payload")
# Record-level metadata columns. Every remaining column maps to a single header.
RECORD_COLUMNS = ("headers", "file", "offset")

# Standard WARC headers. Other columns are mapped by name, e.g. x_page_id to X-Page-Id.
_STANDARD_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
}


@cache
def header_of(column: str) -> str | None:
    """Return the header name for a column, or None if it is not a header column."""
    if column in BLOCK_COLUMNS + RECORD_COLUMNS:
        return None
    return _STANDARD_HEADERS.get(column, column.replace("_", "-").title())


def split_index_path(archive_path: str) -> str:
    """Return the path of the hidden sidecar file that lists an archive's split offsets."""
    directory, _, name = archive_path.rpartition("/")
    return f"{directory}/_{name}.splits"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to a file system and a path within it."""
    file_system, fs_path = fs.FileSystem.from_uri(path)
    return file_system, fs_path.rstrip("/")
